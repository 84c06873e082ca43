"""Detect the license each file declares, falling back to the nearest license file up the directory tree.

Candidate passages are matched to templates by the cosine similarity of their TF-IDF vectors.
Vectors are stored as sparse rows of unigrams and bigrams; dot products are computed by joining on the term.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import SettingsError
from tripmill.functions.expressions import (
    array,
    double,
    let,
    literal,
    named,
    over,
    struct,
    with_columns,
)
from tripmill.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tripmill.operators.joins import join_lookup
from tripmill.storage.workspace import MaterializedDataFrame, checkpoint

# SPDX value for a license that is declared but could not be identified.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = literal(
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*)?(?:\.(?:txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = literal(
    r"licen[cs]e|rights\W++reserved|hereby\W++granted|redistribution|public\W++domain"
)
_WORD = literal(r"\d++(?:\.\d++)*+|\p{L}++")
_SENTENCE_END = literal(r"(?<=[.!?])\s++")
_SENTENCE_OR_LINE_END = literal(r"(?<=[.!?])\s++|\n")
_PARAGRAPH_END = literal(r"\n[^\n\d\p{L}]*+\n")
_COMMENT_BLOCK = literal(r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%)[^\n]*+\n?+)++")
_ENCLOSED_COMMENT = literal(
    r"""(?s)("{3}|'{3}).*?(?:\1|\z)|/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)"""
)
# An uppercase letter is a safe delimiter because it cannot occur in lowercased text.
_GAP_MARKER = literal("X")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Return the ``license`` and its provenance for each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``own``, ``inherited`` or ``none``; ``stated_in`` is the path of the file that declares
    the license, and ``similarity`` is the cosine similarity of the match. Passages rank in this order: whole
    license files, comments and docstrings, line runs and paragraphs, then sentences anywhere in the text.
    Ties are broken by highest similarity, then by license name. An unmatched license file propagates
    ``NOASSERTION``, overriding license files in ancestor directories.

    A null text declares no license, and a null path neither inherits nor propagates one. Rows with the
    same ID and path are treated as one file and get the same result.
    """
    if not templates:
        raise SettingsError("at least one licence template is needed")
    flagged_df = files.selectExpr(
        "doc_id",
        "path",
        "text",
        f"coalesce(path RLIKE {_LICENSE_FILE_PATTERN}, false) AS is_license_file",
    )
    passages_df = checkpoint(
        _extract_passages(
            flagged_df, _collect_header_terms(files.sparkSession, templates)
        )
    ).frame
    unique_passages_df = passages_df.select("passage_id", "passage").dropDuplicates(
        ["passage_id"]
    )
    matches = checkpoint(
        match_templates(unique_passages_df, templates).filter(
            f"similarity >= {double(min_similarity)}"
        )
    )
    candidate_expr = struct(
        is_weak="coalesce(fallback, true)",
        is_unrecognised="license IS NULL",
        trust="trust",
        distance="-similarity",
        license=f"coalesce(license, '{UNRECOGNISED}')",
        stated_in="path",
    )
    declared_licenses = checkpoint(
        join_lookup(passages_df.drop("passage"), matches, ["passage_id"], "left")
        .filter("license IS NOT NULL OR is_license_file")
        .groupBy("doc_id", "path", "is_license_file")
        .agg(*named(own=f"min({candidate_expr})"))
    )
    file_dirs_df = flagged_df.drop("text").selectExpr(
        "*", f"{_split_parent_path('path')} AS folders"
    )
    inherited_licenses = checkpoint(
        _find_inherited_licenses(
            file_dirs_df, declared_licenses.frame.filter("is_license_file")
        )
    )
    with_declared_df = join_lookup(
        file_dirs_df,
        declared_licenses,
        ["doc_id", "path", "is_license_file"],
        "left",
        may_be_hot=False,
    )
    return join_lookup(
        with_declared_df, inherited_licenses, ["folders"], "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(own, above).license AS license",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin",
        "coalesce(own, above).stated_in AS stated_in",
        "-coalesce(own, above).distance AS similarity",
    )


def match_templates(
    passages: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Return the ``license``, ``fallback`` and ``similarity`` of the best template for each distinct ``passage_id``.

    IDF is computed over the templates, since they are what must be distinguished; out-of-vocabulary terms
    get the maximum IDF. A ``passage`` that shares no term with any template is omitted.
    """
    idf_lookup, template_weights = _build_template_vectors(
        passages.sparkSession, templates
    )
    default_idf = _inverse_document_frequency("0", len(templates))
    tfidf_df = join_lookup(
        _compute_term_frequencies(passages, "passage_id"), idf_lookup, ["term"], "left"
    ).selectExpr(
        "passage_id", "term", f"frequency * coalesce(rarity, {default_idf}) AS weight"
    )
    best_match_expr = "min(struct(-similarity AS distance, license, fallback))"
    return (
        join_lookup(_l2_normalize(tfidf_df, "passage_id"), template_weights, ["term"])
        .groupBy("passage_id", "template_no", "license", "fallback")
        .agg(*named(similarity="round(sum(weight * template_weight), 9)"))
        .groupBy("passage_id")
        .agg(*named(nearest=best_match_expr))
        .selectExpr(
            "passage_id",
            "nearest.license",
            "nearest.fallback",
            "-nearest.distance AS similarity",
        )
    )


def _extract_passages(files: DataFrame, header_terms: Sequence[str]) -> DataFrame:
    """Extract candidate license passages from each file; a lower ``trust`` value means higher priority.

    A run of lines continues, including across blank lines, while each line has a license keyword or at least half
    of its terms are ``header_terms``. This captures a whole header even if nothing delimits it from nearby text.
    """

    def tag_with_priority(parts_expr: str, priority: int) -> str:
        return (
            f"transform({parts_expr}, part -> {struct(trust=priority, passage='part')})"
        )

    def filter_by_keyword(parts_expr: str) -> str:
        return f"filter({parts_expr}, part -> part RLIKE {_LICENSE_KEYWORD_PATTERN})"

    matched_terms = f"filter(terms, term -> term IN ({', '.join(map(literal, header_terms)) or 'NULL'}))"
    is_header_line = f"line RLIKE {_LICENSE_KEYWORD_PATTERN} OR " + let(
        "terms",
        _extract_terms("line"),
        f"2 * array_size({matched_terms}) >= array_size(terms)",
    )
    masked_lines = f"transform(split(folded, '\\n'), line -> if({is_header_line}, line, {_GAP_MARKER}))"
    line_runs = f"split(array_join({masked_lines}, '\\n'), {_GAP_MARKER})"
    comments = ", ".join(
        f"regexp_extract_all(folded, {pattern}, 0)"
        for pattern in (_COMMENT_BLOCK, _ENCLOSED_COMMENT)
    )
    exprs_by_priority = (
        "if(is_license_file, array(folded), array())",
        filter_by_keyword(f"concat({comments})"),
        filter_by_keyword(
            f"concat({line_runs}, split(folded, {_PARAGRAPH_END}), if(is_license_file, array(), array(folded)))"
        ),
        filter_by_keyword(
            f"concat(split(folded, {_SENTENCE_END}), split(folded, {_SENTENCE_OR_LINE_END}))"
        ),
    )
    candidates_expr = f"array_distinct(concat({', '.join(tag_with_priority(expr, priority) for priority, expr in enumerate(exprs_by_priority))}))"
    passages_expr = let(
        "folded",
        "lower(coalesce(text, ''))",
        f"if(is_license_file OR folded RLIKE {_LICENSE_KEYWORD_PATTERN}, {candidates_expr}, array())",
    )
    passages_df = files.selectExpr(
        "doc_id", "path", "is_license_file", f"inline({passages_expr})"
    )
    return with_columns(passages_df, {"passage_id": "unhex(md5(passage))"})


def _collect_header_terms(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[str]:
    """Collect the distinct terms of the templates marked ``in_headers``."""
    header_text = " ".join(
        template.text for template in templates if template.in_headers
    )
    return (
        spark.range(0, 1, 1, 1)
        .selectExpr(
            f"array_distinct({_extract_terms(f'lower({literal(header_text)})')})"
        )
        .first()[0]
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[MaterializedDataFrame, MaterializedDataFrame]:
    """Build lookups of each term's IDF (``rarity``) and its L2-normalized ``template_weight`` per template."""
    templates_expr = array(
        struct(
            template_no=index,
            license=literal(license),
            fallback=fallback,
            passage=literal(text),
        )
        for index, (license, text, fallback, _) in enumerate(templates)
    )
    templates_df = spark.range(0, 1, 1, 1).selectExpr(f"inline({templates_expr})")
    term_stats_df = _compute_term_frequencies(
        templates_df, "template_no", "license", "fallback"
    ).selectExpr(
        "*",
        f"{_inverse_document_frequency('count(*) ' + over(['term']), len(templates))} AS rarity",
    )
    vectors = checkpoint(
        _l2_normalize(
            with_columns(term_stats_df, {"weight": "frequency * rarity"}), "template_no"
        )
    )
    idf_df = vectors.frame.select("term", "rarity").distinct()
    weights_df = vectors.frame.selectExpr(
        "term", "template_no", "license", "fallback", "weight AS template_weight"
    )
    return MaterializedDataFrame(idf_df, vectors.row_count), MaterializedDataFrame(
        weights_df, vectors.row_count
    )


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each ``term`` in each passage."""
    grouped_terms = passages.selectExpr(
        *keys, f"explode({_extract_terms('lower(passage)')}) AS term"
    ).groupBy(*keys, "term")
    return grouped_terms.agg(*named(frequency="1 + ln(count(*))"))


def _extract_terms(text_expr: str) -> str:
    """Return a SQL expression for the word unigrams and bigrams of a text."""
    bigrams = "zip_with(words, slice(words, 2, array_size(words)), (word, next) -> word || ' ' || next)"
    return let(
        "words",
        f"regexp_extract_all({text_expr}, {_WORD}, 0)",
        f"concat(words, array_compact({bigrams}))",
    )


def _inverse_document_frequency(document_frequency: str, template_count: int) -> str:
    return f"(1 + ln({double(template_count + 1)} / ({document_frequency} + 1)))"


def _l2_normalize(vectors: DataFrame, key: str) -> DataFrame:
    return with_columns(
        vectors, {"weight": f"weight / sqrt(sum(weight * weight) {over([key])})"}
    )


def _split_parent_path(path_expr: str) -> str:
    """Return a SQL expression for a file's parent directory segments, ignoring empty segments and ``.``."""
    return f"filter(split(regexp_replace({path_expr}, '[^/]*+$', ''), '/'), name -> name NOT IN ('', '.'))"


def _find_inherited_licenses(
    file_dirs: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Map each distinct directory (``folders``) to the match (``above``) of the nearest license file in or above it."""
    dir_licenses_df = license_files.groupBy(
        *named(ancestor=_split_parent_path("path"))
    ).agg(*named(claim="min(own)"))
    ancestors_expr = (
        "transform(sequence(0, array_size(folders)), depth -> slice(folders, 1, depth))"
    )
    ancestors_df = (
        file_dirs.select("folders")
        .distinct()
        .selectExpr("folders", f"explode({ancestors_expr}) AS ancestor")
    )
    return (
        join_lookup(ancestors_df, checkpoint(dir_licenses_df), ["ancestor"])
        .groupBy("folders")
        .agg(*named(above="max_by(claim, array_size(ancestor))"))
    )
