"""Detect each file's declared licence, falling back to the nearest licence file up the directory tree."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from termbook.llm.scanning.licence_match import KEYWORD_PATTERN, TemplateIndex
from termbook.llm.scanning.licence_templates import TEMPLATES
from termbook.llm.support.executors import arrow_function
from termbook.llm.support.frames import join_spread, store, sanitize_text, working_space

UNRECOGNISED = "NOASSERTION"
LICENCE_FILE_NAME = (
    r"(?i)\A((un)?licen[cs]e|copying)([-_][\w.-]*)?(\.(txt|md|rst|lesser))?\z"
)


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Resolve the licence of each file, given columns ``doc_id``, ``repository``, ``path`` and ``text``.

    A file's own licence is found by matching its header and other licensing passages against the (licence, text)
    pairs in ``templates``, with a cosine similarity of at least ``min_score``. Licence files are also matched in
    full and get 'NOASSERTION' if unmatched, so their directory doesn't inherit a licence they may override. Other
    unmatched files inherit from the nearest enclosing directory in their repository that has a licence file.

    Returns the first three input columns plus ``licence``, ``score``, ``origin`` ('own', 'inherited', or null if
    no licence is found) and ``declared_in``, the declaring file's path. Ties between matches, or between licence
    files in a directory, are broken by highest score, then by name. Texts are searched in full, and null text is
    treated as empty. Rows with a null repository or path neither inherit nor propagate a licence. Duplicate rows
    and paths are each matched on their own text. Empty input gives empty output, and other columns are ignored.
    """
    if not templates:
        raise ValueError("there must be a template")
    with working_space(files.sparkSession) as store_result:
        scanned = store(
            _detect_file_licences(files, TemplateIndex(templates), min_score),
            "own-licences",
        )
        inherited = store(_resolve_inherited_licences(scanned), "inherited-licences")
        should_inherit = col("own").isNull() & col("directory").isNotNull()
        inheriting_files = join_spread(
            scanned.filter(should_inherit), inherited, "directory", "doc_id", "left"
        )
        resolved = inheriting_files.unionByName(
            scanned.filter(~should_inherit), allowMissingColumns=True
        )
        origin = when(col("own").isNotNull(), "own").when(
            col("inherited").isNotNull(), "inherited"
        )
        result = resolved.withColumns(
            {"found": coalesce("own", "inherited"), "origin": origin}
        )
        return store_result(
            result.select(
                "doc_id",
                "repository",
                "path",
                "found.licence",
                "found.score",
                "origin",
                "found.declared_in",
            ),
            "licences",
        )


def _detect_file_licences(
    files: DataFrame, index: TemplateIndex, min_score: float
) -> DataFrame:
    """Detect each file's own licence and drop the text column.

    ``directory`` is an array of the repository followed by the path's directory components.
    """
    broadcast_index = files.sparkSession.sparkContext.broadcast(index)
    result_type = pa.struct([("licence", pa.string()), ("score", pa.float64())])

    def match_batch(texts: pa.Array, licence_file_flags: pa.Array) -> pa.Array:
        matches = []
        keyword_flags = pc.match_substring_regex(texts, KEYWORD_PATTERN).to_pylist()
        for text, has_keyword, is_licence in zip(
            texts, keyword_flags, licence_file_flags.to_pylist()
        ):
            match = (
                broadcast_index.value.match(text.as_py(), is_licence, min_score)
                if has_keyword or is_licence
                else None
            )
            matches.append(
                match or ((UNRECOGNISED, 0.0) if is_licence else (None, None))
            )
        return pa.array(matches, result_type)

    match_udf = arrow_function(
        files.sparkSession, match_batch, "licence string, score double"
    )
    path_parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_licence_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(LICENCE_FILE_NAME), lit(False)
    )
    full_path = concat(array(col("repository").cast("string")), path_parts)
    has_location = col("repository").isNotNull() & (size(path_parts) > 0)
    matched = files.select(
        "doc_id",
        "repository",
        "path",
        when(has_location, F.slice(full_path, 1, size(path_parts))).alias("directory"),
        is_licence_file.alias("is_licence_file"),
        inline(array(match_udf(sanitize_text("text"), is_licence_file))),
    )
    own_licence = when(
        col("licence").isNotNull(),
        struct("licence", "score", col("path").alias("declared_in")),
    )
    return matched.withColumn("own", own_licence).drop("licence", "score")


def _resolve_inherited_licences(scanned: DataFrame) -> DataFrame:
    """Map each distinct directory to the licence of its deepest ancestor, including itself, that declares one."""
    files = scanned.filter(col("directory").isNotNull())
    best_match = min_by(
        "own", struct(-col("own.score"), "own.declared_in", "own.licence")
    )
    declared = (
        files.filter("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_match.alias("own"))
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("ancestor", explode(_ancestors(col("directory"))))
    )
    return (
        join_spread(ancestors, declared, "ancestor", "directory")
        .groupBy("directory")
        .agg(max_by("own", size("ancestor")).alias("inherited"))
    )


def _ancestors(directory: Column) -> Column:
    return transform(
        sequence(lit(1), size(directory)), lambda depth: F.slice(directory, 1, depth)
    )
