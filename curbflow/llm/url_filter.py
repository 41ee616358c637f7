"""URL allowlist and blocklist filtering with a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments under any host. Classifying
a URL takes a few dictionary lookups regardless of the number of rules, and requires no shuffle.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm.batches import prepare_executors
from curbflow.llm.words import text_or_empty
from curbflow.sources.dataset import read_table

ALLOW, BLOCK = "allow", "block"

# In each Python worker, the trie uses about 20 times as much memory as the rule text.
MAX_RULE_CHARS = 16_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_LAST_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Rule(NamedTuple):
    """An allow or block rule matching ``host`` and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longest rule, then the longest host, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


@dataclass(slots=True)
class _Node:
    """A trie node. Children are keyed by ``.label`` or ``segment/``, rules by the text after their last slash."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest_tail: int = -1


class UrlTrie:
    """Rules indexed by reversed host labels and path segments. Raises if their total size exceeds ``max_chars``."""

    def __init__(self, rules: Iterable[Rule], max_chars: int = MAX_RULE_CHARS):
        self._root = _Node()
        total_chars = 0
        for rule in rules:
            if (
                rule.verdict not in (ALLOW, BLOCK)
                or not rule.host
                or rule.path[:1] not in ("", "/")
            ):
                raise ValueError(f"not a valid rule: {rule}")
            total_chars += len(rule.name)
            if total_chars > max_chars:
                raise ValueError(
                    f"the rules are too large to broadcast: over {max_chars} characters"
                )
            self._add(rule._replace(host=rule.host.translate(_ASCII_LOWER)))

    def _add(self, rule: Rule) -> None:
        *segments, tail = rule.path.split("/")
        labels = [f".{label}" for label in reversed(rule.host.split("."))]
        node = self._root
        for child_key in labels + [f"{segment}/" for segment in segments]:
            node = node.children.setdefault(child_key, _Node())
        node.rules[tail] = max(
            node.rules.get(tail, rule), rule, key=lambda rule: rule.precedence
        )
        node.longest_tail = max(node.longest_tail, len(tail))

    def best_rule(self, host: str, path: str) -> Rule | None:
        return max(
            self._fitting(host, path.split("/")),
            key=lambda rule: rule.precedence,
            default=None,
        )

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(f".{label}")) is None:
                return
            path_node = host_node
            for segment in segments:
                for prefix_length in range(
                    min(len(segment), path_node.longest_tail) + 1
                ):
                    if rule := path_node.rules.get(segment[:prefix_length]):
                        yield rule
                if (path_node := path_node.children.get(f"{segment}/")) is None:
                    break


def classify_urls(
    pages: DataFrame, trie: UrlTrie, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row.

    The host is parsed after the first ``://`` in ``url`` and ASCII-lowercased. A null URL, or one without
    ``://``, has an empty host and path. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Duplicate rows and null ids are classified like any other row. With ``bare_hosts``, any
    userinfo, port and trailing dot are stripped from the host for matching.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    prepare_executors(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(broadcast_trie.value.best_rule, hosts.to_pylist(), paths.to_pylist())
        )
        names = pa.array([rule.name if rule else None for rule in matches], pa.string())
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    url_parts = pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    lookup_host = (
        F.regexp_replace("host", _USER_PORT_OR_LAST_DOT, "")
        if bare_hosts
        else F.col("host")
    )
    return url_parts.withColumn("judged", match_rules(lookup_host, "path")).select(
        *url_parts.columns, "judged.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest site rule that matches its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), UrlTrie(SITE_RULES))
