"""The channel's reports, each a lazy DataFrame over cleaned tables."""
