"""URL filtering by path rules and a weighted vocabulary.

A url is first matched against explicit allow and block rules on host and
path.  Where no rule fits, an Aho-Corasick automaton counts vocabulary terms in
the url: one strict term rejects it, soft terms only when several different
ones occur together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One of these words is enough to reject a url.  A star marks words that no harmless
# word or name holds; they may touch other letters on one side ("bigcasino.example").
STRICT_TERMS = (
    "blackjack*", "bukkake*", "camgirl*", "casino*", "escorts", "hentai*", "hookup",
    "milf", "phishing", "porn", "porno", "pornhub*", "roulette", "viagra*", "warez*", "xxx",
)

# Words that harmless urls hold too, with their weights.  Several different ones must
# occur, each as a word of its own.
SOFT_TERMS = {
    "adult": 1, "bet": 1, "bonus": 1, "cheap": 1, "crack": 1, "dating": 1, "hot": 1, "loan": 1,
    "lottery": 1, "win": 1,
    "betting": 2, "cams": 2, "erotic": 2, "gambling": 2, "keygen": 2, "nude": 2, "payday": 2,
    "pills": 2, "poker": 2, "sex": 2, "sexy": 2, "slots": 2, "torrent": 2, "webcam": 2,
}

# Rules of the web crawl: (verdict, host followed by the start of the path).
CRAWL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

SOFT_LIMIT = 3


def build_automaton(strict: Sequence[str], soft: Mapping[str, int]) -> ahocorasick.Automaton:
    """Automaton whose values are (term, weight, may touch letters); strict terms have
    no weight.  It is empty without terms."""
    automaton = ahocorasick.Automaton()
    for term, weight in soft.items():
        automaton.add_word(term.lower(), (term.lower(), weight, False))
    for term in strict:
        plain = term.lower().rstrip("*")
        automaton.add_word(plain, (plain, None, plain != term.lower()))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def is_flagged(url: str, automaton: ahocorasick.Automaton, soft_limit: int) -> bool:
    """Whether the url holds a strict term, or several different soft ones whose
    weights reach `soft_limit`."""
    if not len(automaton):
        return False
    text = unquote(url).lower()
    soft: dict[str, int] = {}
    for end, (term, weight, touches) in automaton.iter(text):
        start = end - len(term) + 1
        free_left = start == 0 or not text[start - 1].isalnum()
        free_right = end + 1 == len(text) or not text[end + 1].isalnum()
        whole = free_left and free_right
        if weight is None and (whole or (touches and (free_left or free_right))):
            return True
        if weight is not None and whole:
            soft[term] = weight
            if len(soft) > 1 and sum(soft.values()) >= soft_limit:
                return True
    return False


class RuleBook:
    """Longest-match lookup of host and path rules."""

    def __init__(self, rules: Sequence[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host.lower(), []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule that fits and its verdict.  The longest rule wins; of two
        equally long ones the one with the longer host."""
        best: tuple[int, int, str, str] | None = None
        suffix = host
        while suffix:
            for start, rule, verdict in self.by_host.get(suffix, ()):
                if path.startswith(start):
                    found = (len(rule), len(suffix), rule, verdict)
                    best = max(best, found) if best else found
            suffix = suffix.partition(".")[2]
        return (best[2], best[3]) if best else (None, None)


def with_url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add `host` and `path`: the text after the first `://` up to the first of
    `/ ? #`, with A-Z lower-cased, then up to `?` or `#`.  Both are empty for a
    null url and for one without `://`."""
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)
    return (pages
            .withColumn("path", F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2))
            .withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                            "abcdefghijklmnopqrstuvwxyz")))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = CRAWL_RULES,
                strict: Sequence[str] = STRICT_TERMS, soft: Mapping[str, int] = SOFT_TERMS,
                soft_limit: int = SOFT_LIMIT, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every url: (id, host, path, rule, verdict), one row per input row.

    `rule` is the rule that decided, null where the vocabulary did.  Null and
    malformed urls have an empty host and path; a null url is allowed.  Repeated
    rows are judged alike, and other columns are ignored.
    """
    judged = with_url_parts(
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    id_type = judged.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, book = build_automaton(strict, soft), RuleBook(rules)
        for batch in batches:
            urls, hosts, paths = (batch.column(n).to_pylist() for n in ("url", "host", "path"))
            found, verdicts = [], []
            for url, host, path in zip(urls, hosts, paths):
                rule, verdict = book.find(host, path)
                if rule is None:
                    flagged = is_flagged(url or "", automaton, soft_limit)
                    verdict = "block" if flagged else "allow"
                found.append(rule)
                verdicts.append(verdict)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("host"), batch.column("path"),
                 pa.array(found, pa.string()), pa.array(verdicts, pa.string())],
                names=["id", "host", "path", "rule", "verdict"])

    result = judged.select("id", "url", "host", "path").mapInArrow(
        judge, f"id {id_type}, host string, path string, rule string, verdict string")
    return result.withColumnRenamed("id", id_col)
