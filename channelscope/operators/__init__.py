"""Reusable DataFrame operators behind the channel reports."""
