"""How viewers receive a video, judged from its comments."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions import distinct_words

# Words and emoji of praise and of criticism. Words of scripts without spaces between words count inside longer runs.
PRAISE = (
    "thanks", "thank", "great", "amazing", "awesome", "excellent", "love", "loved", "best", "helpful", "brilliant", "underrated",
    "gracias", "excelente", "genial", "obrigado", "obrigada", "ótimo", "merci", "génial", "danke", "toll", "grazie", "ottimo",
    "спасибо", "отлично", "отличное", "धन्यवाद", "शुक्रिया",
)
PRAISE_ANYWHERE = ("ありがとう", "分かりやすい", "감사합니다", "최고", "谢谢", "很棒", "❤", "👍", "👏", "🙏", "🔥", "💯", "😍", "🥰", "🤩")
CRITICISM = (
    "bad", "worst", "boring", "useless", "terrible", "awful", "hate", "misleading", "clickbait", "disappointing", "disagree",
    "malo", "peor", "aburrido", "péssimo", "chato", "mauvais", "ennuyeux", "schlecht", "langweilig", "pessimo", "noioso",
    "плохо", "скучно", "ужасно", "बेकार",
)
CRITICISM_ANYWHERE = ("つまらない", "별로", "无聊", "👎", "😡", "😠", "🤬", "🤮", "💩")


def _marks(text: Column, words: tuple[str, ...], anywhere: tuple[str, ...]) -> Column:
    letter = r"[\p{L}\p{M}\p{Nd}]"
    # A look at the next character spares most places of a text the comparison with every mark.
    first, lowest = "".join(sorted({w[0] for w in words})), min(w[0] for w in anywhere)
    whole = f"(?=[{first}])(?<!{letter})(?:{'|'.join(words)})(?!{letter})"
    return F.regexp_count(text, F.lit(f"{whole}|(?=[{lowest}-\\x{{10FFFF}}])(?:{'|'.join(anywhere)})"))


def comment_sentiment(comments: DataFrame, least_comments: int = 20, certainty: float = 4.0, least_odds: float = 2.0) -> DataFrame:
    """Per video id: how many of its comments are favourable, critical or neither, and their shares.

    A comment with more marks of praise than of criticism is favourable, and the other way round. The comments decided
    so teach the other words, of any language: a word of at least ``least_comments`` comments leans to the side on which it
    stands more often than other words, by ``certainty`` standard errors and ``least_odds`` times the odds. Comments without marks, or with as
    many of both, go where most of their leaning words go. Comments without text are neither.
    """
    text = F.lower(F.coalesce("comments", F.lit("")))
    balance = _marks(text, PRAISE, PRAISE_ANYWHERE) - _marks(text, CRITICISM, CRITICISM_ANYWHERE)
    judged = comments.select("comment_id", "vid_id", text.alias("text"), F.signum(balance).cast("int").alias("tone"))

    decided = judged.where("tone != 0").select("tone", F.explode(distinct_words("text")).alias("word"))
    words = decided.groupBy("word").agg(F.count("*").alias("n"), F.count_if(F.col("tone") > 0).alias("praising"))
    # Long comments have more words and more marks, so words are compared with the rate over all words, not over comments.
    usual = words.agg(F.try_divide(F.sum("praising"), F.sum("n"))).scalar()
    rated = words.where(F.col("n") >= least_comments).withColumn("usual", usual)
    surplus = F.col("praising") - F.col("n") * F.col("usual")
    error = F.sqrt(F.col("n") * F.col("usual") * (1 - F.col("usual")))
    odds = (F.col("praising") + 1) / (F.col("n") - F.col("praising") + 1)
    ratio = F.abs(F.ln(odds * F.try_divide(1 - F.col("usual"), F.col("usual"))))
    leaning = rated.where((F.abs(surplus) > certainty * error) & (ratio > math.log(least_odds)))
    leaning = leaning.select("word", F.signum(surplus).cast("int").alias("lean"))

    found = judged.where((F.col("tone") == 0) & F.col("vid_id").isNotNull())
    found = found.select("comment_id", "vid_id", F.explode(distinct_words("text")).alias("word")).join(leaning, "word")
    swayed = found.groupBy("comment_id", "vid_id").agg(F.signum(F.sum("lean")).cast("int").alias("tone"))

    # Comments are counted by tone once all together, and those swayed by their words a second time.
    def counts(rows: DataFrame, total: int) -> DataFrame:
        return rows.where(F.col("vid_id").isNotNull()).groupBy("vid_id").agg(
            (F.count("*") * total).alias("comments"),
            F.count_if(F.col("tone") > 0).alias("favourable"),
            F.count_if(F.col("tone") < 0).alias("critical"),
        )

    both = counts(judged, 1).unionByName(counts(swayed, 0)).groupBy("vid_id")
    report = both.agg(*[F.sum(c).alias(c) for c in ("comments", "favourable", "critical")])
    report = report.withColumn("neither", F.col("comments") - F.col("favourable") - F.col("critical"))
    return report.withColumns({f"{c}_share": F.col(c) / F.col("comments") for c in ("favourable", "critical", "neither")})
