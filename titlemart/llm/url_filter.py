"""URL filtering by site rules and a weighted term blocklist. No shuffle is needed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from titlemart.functions.base import alias_columns
from titlemart.llm.frames import ascii_lower, text_or_empty, with_struct_fields
from titlemart.llm.workers import map_texts

# Terms that on their own identify adult, gambling, pharma spam or piracy sites.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "milf",
    "porn",
    "porno",
    "sexcam",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are common on such sites but also have benign uses, weighted by signal strength.
SOFT_TERMS = {
    "adult": 1.25,
    "bet": 1.0,
    "bets": 1.25,
    "betting": 1.25,
    "bonus": 0.75,
    "cams": 1.0,
    "cheap": 0.75,
    "crack": 1.0,
    "dating": 0.75,
    "erotic": 1.5,
    "escort": 1.5,
    "escorts": 1.5,
    "free": 0.75,
    "gambling": 1.25,
    "girls": 0.75,
    "hot": 0.75,
    "jackpot": 1.5,
    "loans": 1.0,
    "lottery": 1.0,
    "naked": 1.25,
    "nude": 1.5,
    "payday": 1.25,
    "pharmacy": 0.75,
    "pills": 1.25,
    "poker": 1.25,
    "replica": 1.25,
    "roulette": 1.25,
    "sex": 1.25,
    "slots": 1.25,
    "spam": 1.25,
    "torrent": 1.25,
    "win": 0.75,
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS_TYPE = pa.struct(
    {
        "terms": pa.list_(pa.string()),
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
    }
)


class SiteRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs with a strict term, or multiple soft terms with total weight >= ``soft_limit``.

    Terms must be lowercase. They match only when not adjacent to a letter, so ``sex`` does not
    match ``essex`` but ``casino`` matches ``casino777``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        return automaton

    def hits(self, urls: pa.Array) -> pa.Array:
        """Return the distinct terms and hit totals for each percent-decoded, lowercased URL."""
        return pa.array(
            [self._hits(unquote(url).lower()) for url in urls.to_pylist()], _HITS_TYPE
        )

    def _hits(self, url: str) -> tuple[list[str], int, int, float]:
        padded = f" {url} "
        matches = {
            term: weight
            for end, (term, weight) in (
                self._automaton.iter(padded) if self._automaton else ()
            )
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        soft_weights = [weight for weight in matches.values() if weight is not None]
        return (
            sorted(matches),
            len(matches) - len(soft_weights),
            len(soft_weights),
            sum(soft_weights),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist | None = None,
) -> DataFrame:
    """Add a ``verdict`` for each ``url``. Site rules take precedence over the term blocklist.

    Also adds ``host``, ``path``, the longest matching ``rule`` (``block`` wins ties), the matched
    ``terms``, and their ``strict_hits``, ``soft_hits`` and ``soft_weight``. These replace columns
    of the same name; other columns and duplicate rows are preserved. A null URL, or one without
    ``://``, has an empty host and path and is classified by its terms alone.
    """
    blocklist = blocklist or TermBlocklist()
    url = text_or_empty("url")
    parsed_df = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    hits_schema = (
        "terms array<string>, strict_hits int, soft_hits int, soft_weight double"
    )
    hits_df = with_struct_fields(
        parsed_df, map_texts(pages, blocklist.hits, hits_schema, "url")
    )
    reaches_soft_limit = (col("soft_hits") > 1) & (
        col("soft_weight") >= blocklist.soft_limit
    )
    term_verdict = when(
        (col("strict_hits") > 0) | reaches_soft_limit, "block"
    ).otherwise("allow")
    return with_struct_fields(hits_df, _match_site_rule(rules, term_verdict))


def _match_site_rule(rules: Sequence[SiteRule], default_verdict: Column) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A site rule's verdict is 'allow' or 'block'.")

    def build_result(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            *alias_columns(rule=lit(rule_name).cast("string"), verdict=verdict)
        )

    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            build_result(rule.host + rule.path, lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    return coalesce(*rule_matches, build_result(None, default_verdict))
