"""Default settings for the built-in reports and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column

from panelwright.llm.mixing import Margin, infer_topic
from panelwright.llm.url_filter import ALLOW, BLOCK, Rule

NUM_SHARDS = 24
TOKEN_SHARE = 0.6

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def mixing_margins(topic: Column | None = None) -> list[Margin]:
    """Return margins that downweight dominant sources strongly, languages moderately, and topics slightly."""
    topic = infer_topic() if topic is None else topic
    return [
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.8),
        Margin(topic, exponent=0.9),
    ]
