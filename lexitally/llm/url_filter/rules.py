"""Allow or block URLs by the longest matching rule, falling back to the classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.url_filter.classifier import UrlClassifier
from lexitally.llm.url_filter.words import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule's display name in the output."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the classifier's ``log_odds`` for each row.

    The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` is null and the page
    is blocked when its log odds are positive. A null URL, or one without ``://``, gets an empty host and path and the
    prior log odds. Rows are classified independently, regardless of ID. Empty input produces an empty result.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matches = [
        F.when(rule.fits(host, path), build_decision(rule.name, F.lit(rule.verdict)))
        for rule in sorted_rules
    ]
    fallback = build_decision(
        None, F.when(F.col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    )
    return (
        classifier.score(pages)
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("decision", F.coalesce(*matches, fallback))
        .select("page_id", "host", "path", "decision.*", "log_odds")
    )
