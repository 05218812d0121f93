"""Allow or block pages by URL, applying explicit rules first and falling back to a token-based classifier.

Host names concatenate words, so they are first segmented with a unigram model and the Viterbi algorithm. Multinomial
naive Bayes then scores the host and path tokens. Each distinct host is segmented once, and unigram counts are
looked up by joining on its substrings, so the vocabulary can be of any size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import ascii_lower, broadcast_if_small, stage, with_lookup
from panelwright.llm.linear import sigmoid
from panelwright.llm.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LETTERS = 24
TOKEN_BUCKETS = 1 << 20

# Keywords for gambling, adult, drug-selling and advertising sites, used to weakly label hosts when no labels exist.
SEED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_TOKEN_PATTERN = "[a-z]+|[0-9]+"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def count_words(pages: DataFrame) -> DataFrame:
    """Count words in page text and in hyphen-delimited parts of host names, returning ``word`` and ``uses``.

    Only standalone words are counted, so a URL printed in a page's text is not added to the vocabulary.
    """
    visible_text = F.regexp_replace("html", "<[^<>]*>", " ")
    token_counts = (
        pages.select(F.explode(F.split(visible_text, r"\s")).alias("spelling"))
        .groupBy("spelling")
        .count()
    )
    text_words = token_counts.select(
        F.lower(
            F.regexp_extract("spelling", r"^\p{Punct}*+([A-Za-z]++)\p{Punct}*$", 1)
        ),
        "count",
    )
    hyphenated = F.regexp_extract_all(
        "host", F.lit("(?<=-)[a-z]+|(?<![a-z])[a-z]++(?=-)"), 0
    )
    host_words = _distinct_hosts(pages).select(F.explode(hyphenated), F.lit(1))
    all_words = text_words.toDF("word", "uses").union(host_words).filter("word != ''")
    return all_words.groupBy("word").agg(F.sum("uses").alias("uses"))


def split_words(
    text: str, costs: Mapping[str, float], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation. Out-of-vocabulary words cost ``unknown_cost`` plus log(10) per letter."""
    best = [(0.0, 0)]
    for stop in range(1, len(text) + 1):
        segments = (
            (start, text[start:stop])
            for start in range(max(stop - MAX_WORD_LETTERS, 0), stop)
        )
        best.append(
            min(
                (
                    best[start][0]
                    + costs.get(segment, unknown_cost + len(segment) * math.log(10)),
                    start,
                )
                for start, segment in segments
            )
        )
    words, stop = [], len(text)
    while stop:
        words.append(text[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def with_host_words(
    pages: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Add ``host``, ``path`` and ``host_words``, the host segmented into words and digit sequences.

    ``word_counts`` has the ``word`` and ``uses`` columns returned by ``count_words``. ``known_words`` are always in
    the vocabulary, and the top-level domain is not segmented. A URL that is null or has no ``://`` gets an empty
    host and path, and no words.
    """
    counts = stage(word_counts.select("word", "uses").filter("uses > 0"))
    total = (counts.agg(F.sum("uses")).first()[0] or 0) + len(known_words) + 1

    def split_host(host: str, matches: list[dict]) -> Iterator[str]:
        frequencies = dict.fromkeys(known_words, 1) | {
            entry["word"]: entry["uses"] for entry in matches
        }
        costs = {word: math.log(total / count) for word, count in frequencies.items()}
        host_prefix, _, tld = host.rpartition(".") if "." in host else (host, "", "")
        for token in re.findall(_TOKEN_PATTERN, host_prefix):
            yield from (
                [token]
                if token.isdigit()
                else split_words(token, costs, math.log(total))
            )
        yield from re.findall(_TOKEN_PATTERN, tld)

    @F.arrow_udf("array<string>")
    def split_hosts(hosts: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(split_host(*row))
                for row in zip(hosts.to_pylist(), matches.to_pylist())
            ],
            pa.list_(pa.string()),
        )

    hosts = stage(
        _distinct_hosts(pages).withColumn("number", F.monotonically_increasing_id())
    )
    matched_words = hosts.select(
        "number", F.explode(_candidate_words()).alias("word")
    ).join(counts, "word")
    matches_by_host = matched_words.groupBy("number").agg(
        F.collect_list(F.struct("word", "uses")).alias("found")
    )
    host_words = split_hosts("host", F.coalesce("found", F.array())).alias("host_words")
    segmented_hosts = broadcast_if_small(
        stage(
            hosts.join(matches_by_host, "number", "left").select(
                F.col("host").alias("key"), host_words
            )
        )
    )

    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return with_lookup(
        parsed, F.col("host"), segmented_hosts, lambda match: match.dropFields("key")
    )


def has_seed_word(seed_words: Sequence[str] = SEED_WORDS) -> Column:
    """Return a weak label for unlabelled corpora. The model also learns words that co-occur with the seed words."""
    return F.arrays_overlap("host_words", F.array(*map(F.lit, seed_words)))


@dataclass(frozen=True)
class UrlClassifier:
    prior: float
    evidence: np.ndarray

    @classmethod
    def fit(
        cls, segmented: DataFrame, is_blocked: Column, smoothing: float = 2.0
    ) -> UrlClassifier:
        """Fit on per-class token counts from the output of ``with_host_words``, skipping null ``is_blocked`` rows.

        Tokens are hashed into a fixed number of buckets to bound the model size. Each bucket gets ``smoothing``
        pseudocounts, split in proportion to the classes' token totals, so unseen tokens do not affect the score.
        A model fitted without blocked rows blocks nothing.
        """
        labelled = segmented.select(
            is_blocked.cast("int").alias("label"), _token_buckets().alias("buckets")
        ).dropna()
        # Append a sentinel bucket to count the rows in each class.
        occurrences = labelled.select(
            "label", F.explode(F.array_append("buckets", TOKEN_BUCKETS)).alias("bucket")
        )
        table = occurrences.groupBy("label", "bucket").count().toArrow()
        counts = np.zeros((2, TOKEN_BUCKETS + 1))
        counts[table["label"].to_numpy(), table["bucket"].to_numpy()] = table[
            "count"
        ].to_numpy()

        row_counts = counts[:, -1] + 1
        counts = counts[:, :-1]
        totals = counts.sum(axis=1, keepdims=True) + 1
        log_likelihoods = np.log(counts / totals + smoothing / totals.sum())
        return cls(
            math.log(row_counts[1] / row_counts[0]),
            (log_likelihoods[1] - log_likelihoods[0]).astype(np.float32),
        )

    def judge(
        self, segmented: DataFrame, rules: Sequence[Rule] = (), max_score: float = 0.5
    ) -> DataFrame:
        """Classify each row from ``with_host_words`` independently, adding ``block_score``, ``rule`` and ``verdict``.

        The longest matching rule takes precedence, with ties going to the first. If no rule matches, ``rule`` is null
        and the URL is blocked when its score exceeds ``max_score``. A URL with no tokens scores the prior probability.
        """

        @F.arrow_udf("double")
        def score(buckets: pa.Array) -> pa.Array:
            row_idx = np.repeat(
                np.arange(len(buckets)), buckets.value_lengths().to_numpy()
            )
            log_likelihood_ratio = np.bincount(
                row_idx, self.evidence[buckets.flatten().to_numpy()], len(buckets)
            )
            return pa.array(sigmoid(self.prior + log_likelihood_ratio))

        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        rule_conditions = [
            (rule, rule.fits(F.col("host"), F.col("path"))) for rule in sorted_rules
        ]
        model_verdict = F.when(F.col("block_score") > max_score, BLOCK).otherwise(ALLOW)
        return segmented.withColumn("block_score", score(_token_buckets())).withColumns(
            {
                "rule": F.coalesce(
                    *(
                        F.when(condition, rule.name)
                        for rule, condition in rule_conditions
                    ),
                    F.lit(None).cast("string"),
                ),
                "verdict": F.coalesce(
                    *(
                        F.when(condition, rule.verdict)
                        for rule, condition in rule_conditions
                    ),
                    model_verdict,
                ),
            }
        )


def _distinct_hosts(pages: DataFrame) -> DataFrame:
    return pages.select(extract_host(F.col("url")).alias("host")).distinct()


def _candidate_words() -> Column:
    """Return the host's distinct alphabetic substrings of up to ``MAX_WORD_LETTERS`` letters."""

    def build_prefixes(substring: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(substring)),
            lambda length: F.left(substring, length),
        )

    substrings = F.regexp_extract_all(
        "host", F.lit(f"(?=([a-z]{{1,{MAX_WORD_LETTERS}}}))"), 1
    )
    return F.array_distinct(F.flatten(F.transform(substrings, build_prefixes)))


def _token_buckets() -> Column:
    """Hash host and path tokens into buckets. Individual numbers carry little signal, so all map to one token."""
    tokens = F.concat(
        "host_words",
        F.regexp_extract_all(ascii_lower(F.col("path")), F.lit(_TOKEN_PATTERN), 0),
    )
    normalised = F.transform(
        tokens, lambda token: F.when(token < "a", "0").otherwise(token)
    )
    return F.transform(
        normalised, lambda token: F.pmod(F.hash(token), F.lit(TOKEN_BUCKETS))
    )
