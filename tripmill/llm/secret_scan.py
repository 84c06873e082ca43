"""Find and redact credentials in texts.

A trigram index names the few documents in which each rule can match, and only those meet its regular
expression. Rules without a mandatory trigram scan every text. Everything is built-in SQL, so no Python
runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.errors import SettingsError
from tripmill.functions.expressions import let, literal, quoted, struct
from tripmill.llm.trigrams import (
    MATCH_ALL,
    find_candidate_documents,
    required_trigrams,
    build_trigram_postings,
)
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import checkpoint


@dataclass(frozen=True)
class SecretRule:
    """The leftmost matches of a Java ``pattern`` that do not overlap.

    A match is dropped if its ``group`` has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# The publicly documented shapes of common credentials.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
SECRET_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # A header without the rest is matched and then dropped, so that the search does not start again inside it.
    SecretRule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,}+((?:\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,})?)",
        group=1,
    ),
    # Neither part can run past the next "://", so the search is linear however long they are.
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """For every row, ``doc_id`` and its ``spans`` (``kind``, ``start``, ``end``).

    Places are code points from 0, the end exclusive. Spans are in the order of their start and then of
    ``rules``; those of different kinds may overlap. ``postings`` may be a stored ``trigram_postings`` of
    the same documents. A null or empty text has no spans. Rows with a null or shared id share their
    postings, but each row is verified on its own text and keeps its own result.
    """
    return _with_spans(documents.select("doc_id", "text"), rules, postings).select(
        "doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with ``replacement`` in the ``text`` for each run of spans of ``find_secrets``.

    A changed text's length goes to ``length_column``, if there is such a column. Rows without a
    secret, those with a null text included, stay as they are.
    """
    # With starts and ends sorted separately, uncovered text lies between the n-th end and the next start.
    gaps = "arrays_zip(concat(array(0), sort_array(spans.end)), concat(sort_array(spans.start), array(length(text))))"
    uncovered = f"filter({gaps}, (gap, no) -> gap.`0` < gap.`1` OR no IN (0, array_size(spans)))"
    parts = f"transform({uncovered}, gap -> array_join(slice(characters, gap.`0` + 1, gap.`1` - gap.`0`), ''))"
    redacted = let(
        "characters", "split(text, '')", f"array_join({parts}, {literal(replacement)})"
    )
    changes = {"text": "redacted", length_column: "length(redacted)"}
    columns = (
        f"coalesce({changes.get(name, 'NULL')}, row.{quoted(name)})"
        for name in documents.columns
    )
    found = _with_spans(documents, rules, None)
    changed = found.selectExpr(
        "row", f"if(array_size(spans) > 0, {redacted}, NULL) AS redacted"
    )
    return changed.selectExpr(*columns).toDF(*documents.columns)


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Each document's ``doc_id``, ``text`` and ``spans``, and all its columns as ``row``."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise SettingsError("secret rules are needed, each of a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := required_trigrams(rule.pattern)) != MATCH_ALL
    }
    rows = documents.selectExpr("doc_id", "struct(*) AS row")
    if queries:
        if postings is None:
            postings = build_trigram_postings(
                documents,
                set().union(*(query.trigrams() for query in queries.values())),
            )
        candidates = checkpoint(find_candidate_documents(postings, queries))
        rows = join_lookup(rows, candidates, ["doc_id"], "left", few_match=True)

    def verified(rule_no: int, rule: SecretRule) -> str:
        wanted = (
            f"array_contains(candidate_for, {literal(rule.kind)})"
            if rule.kind in queries
            else "true"
        )
        return f"if({wanted} AND text IS NOT NULL, {_build_match_spans(rule_no, rule)}, array())"

    found = f"sort_array(concat({', '.join(verified(*numbered) for numbered in enumerate(rules))}))"
    spans = f"transform({found}, span -> {struct(kind='span.kind', start='span.start', end='span.end')})"
    return rows.selectExpr("*", "row.text").selectExpr(
        "doc_id", "text", "row", f"{spans} AS spans"
    )


def _build_match_spans(rule_no: int, rule: SecretRule) -> str:
    """SQL tells no match's place, so it is summed up from the lengths of the matches and of the text between."""
    pattern = literal(rule.pattern)
    between = f"slice(split(text, {pattern}), 1, array_size(matches))"
    ends = _prefix_sums(
        f"zip_with({between}, matches, (gap, match) -> length(gap) + length(match))"
    )
    span = struct(
        start="ends[no] - length(match)",
        rule_no=rule_no,
        kind=literal(rule.kind),
        end="ends[no]",
    )
    spans = let("ends", ends, f"transform(matches, (match, no) -> {span})")
    tested = (
        f"regexp_extract_all(text, {pattern}, {rule.group})"
        if rule.group
        else "matches"
    )
    passed = let(
        "tested",
        tested,
        f"filter({spans}, (span, no) -> length(tested[no]) >= {rule.min_length})",
    )
    return let(
        "matches",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"if(array_size(matches) > 0, {passed}, array())",
    )


def _prefix_sums(numbers: str) -> str:
    """Each pass doubles the reach of the sums, so a text with very many matches takes no quadratic time."""
    doubled = "transform(sums, (sum, no) -> sum + coalesce(get(sums, no - shiftleft(1, pass)), 0))"
    passes = "sequence(0, int(log2(array_size(numbers))))"
    return let(
        "numbers", numbers, f"aggregate({passes}, numbers, (sums, pass) -> {doubled})"
    )
