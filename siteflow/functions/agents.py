"""User agent classification."""

from __future__ import annotations

# Substrings of user agents that announce automated clients (case-insensitive).
AUTOMATION_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|curl|wget|python|httpclient|java/|go-http|scrapy|headless)"
