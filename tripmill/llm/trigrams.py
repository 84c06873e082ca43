"""Build a trigram inverted index and compile regular expressions into Boolean queries against it.

Based on Cox, "Regular expression matching with a trigram index", 2012. A query is a necessary condition
for a regex match, so the index can prune documents without false negatives. Trigrams are
lowercased.
"""

import functools
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

from pyspark.sql import DataFrame

from tripmill.functions.expressions import array, let, literal, named

_MAX_EXACT_STRINGS = 16
_MASK_BITS = 64
# Syntax that Python and Spark's Java regex engine parse differently: nested or intersected classes, \v, Unicode case.
_AMBIGUOUS_SYNTAX = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*u")


@dataclass(frozen=True)
class TrigramQuery:
    """An ``AND`` or ``OR`` over trigrams and subqueries."""

    operator: str
    terms: "frozenset[Query | str]"

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def sql(self, trigram_predicate: Callable[[str], str]) -> str:
        """Render the query as a SQL predicate, calling ``trigram_predicate`` for each trigram."""
        terms = sorted(
            (
                trigram_predicate(term)
                if isinstance(term, str)
                else term.sql(trigram_predicate)
            )
            for term in self.terms
        )
        return "(" + (f" {self.operator} ".join(terms) or "true") + ")"


MATCH_ALL = TrigramQuery("AND", frozenset())


@functools.cache
def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query all matching texts satisfy, or ``MATCH_ALL`` if nothing is required or the syntax is unsupported."""
    if _AMBIGUOUS_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with one (``trigram``, ``doc_id``) row per distinct trigram in each text.

    A full index can be persisted and reused for any rule. For a single scan, pass only the ``trigrams`` to be queried.
    """
    if trigrams is None:
        trigrams_expr = (
            "array_distinct(regexp_extract_all(folded, '(?s)(?=(...)).', 1))"
        )
    else:
        trigrams_expr = f"filter({array(map(literal, sorted(trigrams)))}, trigram -> contains(folded, trigram))"
    return documents.selectExpr(
        f"explode({let('folded', 'lower(text)', trigrams_expr)}) AS trigram", "doc_id"
    )


def find_candidate_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the matching query names in ``candidate_for``.

    Posting lists are intersected using a per-document bitmask with one bit per trigram. This keeps common
    trigrams from becoming hot keys and allows partial aggregation before the shuffle.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    bit_positions = {
        trigram: divmod(index, _MASK_BITS)
        for index, trigram in enumerate(query_trigrams)
    }
    trigram_literals = ", ".join(map(literal, query_trigrams))
    indexed_postings = postings.filter(f"trigram IN ({trigram_literals})").selectExpr(
        "doc_id",
        f"int(array_position(array({trigram_literals}), trigram)) - 1 AS number",
    )
    masks = {
        f"mask_{word}": f"bit_or(if(number DIV {_MASK_BITS} = {word}, shiftleft(1L, number % {_MASK_BITS}), 0))"
        for word, _ in bit_positions.values()
    }

    def has_trigram(trigram: str) -> str:
        return "getbit(mask_{}, {}) = 1".format(*bit_positions[trigram])

    matched_names = array(
        f"if({query.sql(has_trigram)}, {literal(name)}, NULL)"
        for name, query in queries.items()
    )
    return (
        indexed_postings.groupBy("doc_id")
        .agg(*named(**masks))
        .filter(" OR ".join(query.sql(has_trigram) for query in queries.values()))
        .selectExpr("doc_id", f"array_compact({matched_names}) AS candidate_for")
    )


# Analysis result for a subpattern: the exact set of strings it can match if that is small, otherwise a query.
_MatchInfo = set[str] | TrigramQuery


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    required, exact_strings = [], {""}
    for item in items:
        match_info = _analyze_item(*item)
        if isinstance(match_info, TrigramQuery):
            required += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_item(opcode: object, argument: object) -> _MatchInfo:
    match opcode, argument:
        case codes.LITERAL, int(code_point) if code_point < 128:
            return {chr(code_point).lower()}
        case codes.RANGE, (low, high) if high < 128:
            return {chr(code_point).lower() for code_point in range(low, high + 1)}
        case codes.IN, members:
            return _analyze_alternation([_analyze_item(*member) for member in members])
        case codes.BRANCH, (_, alternatives):
            return _analyze_alternation(
                [_analyze_sequence(alternative) for alternative in alternatives]
            )
        case (codes.SUBPATTERN, (_, _, _, subpattern)) | (
            codes.ATOMIC_GROUP,
            subpattern,
        ):
            return _analyze_sequence(subpattern)
        case codes.MAX_REPEAT | codes.MIN_REPEAT | codes.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            if min_repeats:
                return _as_query(
                    _analyze_sequence(list(subpattern) * min(min_repeats, 3))
                )
            return (
                _analyze_alternation([{""}, _analyze_sequence(subpattern)])
                if max_repeats == 1
                else MATCH_ALL
            )
        case codes.AT | codes.ASSERT | codes.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(match_info, set) for match_info in alternatives):
        exact_strings = set().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery("AND", frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = (query.terms if query.operator == "AND" else [query] for query in queries)
    return TrigramQuery("AND", frozenset().union(*terms))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with ``OR``, dropping redundant alternatives whose terms are a strict superset of another's."""
    conjunctions = {_all_of([query]) for query in queries}
    minimal = {
        query
        for query in conjunctions
        if not any(other.terms < query.terms for other in conjunctions)
    }
    return (
        minimal.pop() if len(minimal) == 1 else TrigramQuery("OR", frozenset(minimal))
    )
