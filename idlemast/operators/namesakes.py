"""Find likely duplicate towers: pairs that are close together and have similar names.

In sparse grid cells, names are compared directly. In a dense cell, such as one around a placeholder position,
that would be quadratic, so each name gets blocking signatures and only names that share one are compared. Similar
names always share at least one signature. In both cases the final comparison uses the full names.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlemast.functions.geo import COORDINATE_COLUMNS
from idlemast.operators.grid import (
    CELL_COLUMNS,
    assign_target_cells,
    explode_probe_cells,
    filter_within_radius,
)
from idlemast.operators.keyed import salted_join, two_sided_salted_join
from idlemast.workspace import materialize

CROWDED_CUBE = 64

_MAX_EDIT_DISTANCE = 2
# A string of this length produces 91 deletion signatures.
_SHORT_TEXT_LENGTH = 12
_ROWS_PER_SALT_BUCKET = 5_000


def find_similar_name_pairs(towers: DataFrame, radius_miles: float) -> DataFrame:
    """Find tower pairs within the radius whose names are within two edits, or where one is a prefix of the other.

    ``towers`` has one row per ``site_no``. Names are trimmed and lowercased before comparison; empty names never
    match. Returns ``site_a``, ``site_b``, ``distance`` and ``name_edits``, with ``site_a < site_b``.
    """
    named_towers = materialize(
        towers.selectExpr(
            "site_no", "lower(trim(site_name)) AS name", *COORDINATE_COLUMNS
        ).filter("name <> ''")
    )
    a = explode_probe_cells(
        named_towers.toDF("site_a", "name_a", *COORDINATE_COLUMNS), radius_miles
    )
    b = assign_target_cells(
        named_towers.toDF("site_b", "name_b", *COORDINATE_COLUMNS), radius_miles
    )
    dense_cells = (
        b.groupBy(*CELL_COLUMNS).count().filter(f"count > {CROWDED_CUBE}").drop("count")
    )
    if dense_cells.isEmpty():
        candidates = a.join(b, list(CELL_COLUMNS))
    else:
        dense_cells = materialize(dense_cells)
        sparse_pairs = salted_join(
            a,
            salted_join(b, dense_cells, CELL_COLUMNS, "left_anti", ["site_b"]),
            CELL_COLUMNS,
            spread_by=["site_a"],
        )
        dense_a = materialize(
            salted_join(a, dense_cells, CELL_COLUMNS, "left_semi", ["site_a"])
        )
        dense_b = materialize(
            salted_join(b, dense_cells, CELL_COLUMNS, "left_semi", ["site_b"])
        )
        candidates = sparse_pairs.unionByName(_join_on_signatures(dense_a, dense_b))
    pairs = _filter_similar_names(
        filter_within_radius(candidates.filter("site_a < site_b"), radius_miles)
    )
    return pairs.select("site_a", "site_b", "distance", "name_edits")


def _filter_similar_names(pairs: DataFrame) -> DataFrame:
    edit_distance_sql = f"""
        if(startswith(name_a, name_b) OR startswith(name_b, name_a),
           abs(length(name_a) - length(name_b)),
           levenshtein(name_a, name_b, {_MAX_EDIT_DISTANCE}))
    """
    return pairs.withColumn("name_edits", F.expr(edit_distance_sql)).filter(
        "name_edits >= 0"
    )


def _join_on_signatures(a: DataFrame, b: DataFrame) -> DataFrame:
    """Match the distinct names in each cell first, then join the similar pairs back to their towers."""
    all_names = a.selectExpr(*CELL_COLUMNS, "name_a AS name", "true AS is_a").union(
        b.selectExpr(*CELL_COLUMNS, "name_b", "false")
    )
    names = materialize(
        all_names.distinct().withColumns(
            {"cube": F.xxhash64(*CELL_COLUMNS), "id": F.xxhash64(*CELL_COLUMNS, "name")}
        )
    )
    candidates = materialize(find_candidate_name_pairs(names).distinct())
    for side, join_keys in (("a", ["id_a"]), ("b", [*CELL_COLUMNS, "id_b"])):
        side_names = names.filter(f"is_a = {side == 'a'}").selectExpr(
            *CELL_COLUMNS, f"name AS name_{side}", f"id AS id_{side}"
        )
        candidates = salted_join(
            candidates, side_names, join_keys, spread_by=["id_a", "id_b"]
        )
    similar_names = materialize(
        _filter_similar_names(candidates).select(*CELL_COLUMNS, "name_a", "name_b")
    )
    matched_a = salted_join(
        a, similar_names, [*CELL_COLUMNS, "name_a"], spread_by=["site_a"]
    )
    return two_sided_salted_join(
        b, materialize(matched_a), [*CELL_COLUMNS, "name_b"], _ROWS_PER_SALT_BUCKET
    )


def find_candidate_name_pairs(names: DataFrame) -> DataFrame:
    """Return ``id_a`` and ``id_b`` for names that share a signature, including all similar pairs within a ``cube``.

    ``names`` holds the ``name`` and ``id`` rows of both sides, distinguished by ``is_a``. Prefix matches are found
    by comparing each full name's signature with those of every prefix on the other side.
    """
    # The planner doesn't know that each name explodes into dozens of signatures and would use too few tasks.
    names = names.repartition(
        int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    full_signatures = names.selectExpr(
        "id", "is_a", "xxhash64(cube, is_a, name) AS signature"
    )
    prefix_lengths = names.selectExpr(
        "*", "explode(sequence(1, length(name))) AS chars"
    )
    prefix_signatures = prefix_lengths.selectExpr(
        "id", "is_a", "xxhash64(cube, NOT is_a, left(name, chars))"
    )
    signatures = materialize(
        reduce(
            DataFrame.union,
            _generate_edit_signatures(names),
            full_signatures.union(prefix_signatures),
        ).distinct()
    )
    sides = [
        signatures.filter(f"is_a = {side == 'a'}").selectExpr(
            f"id AS id_{side}", "signature"
        )
        for side in "ab"
    ]
    return two_sided_salted_join(*sides, ["signature"], _ROWS_PER_SALT_BUCKET).drop(
        "signature"
    )


def _generate_edit_signatures(names: DataFrame) -> Iterator[DataFrame]:
    """Yield signatures such that any two names within two edits share one, regardless of length.

    The names in a cell start as one group. A group's common prefix and suffix carry no information and are stripped.
    Small groups use the group ID as the signature. Short strings use deletion variants, since two strings within two
    edits become equal after at most two deletions from each. ``_regroup_by_segment`` splits the remaining groups and
    shortens their strings for the next iteration.
    """
    texts = names.selectExpr("id", "is_a", "cube AS group", "name AS text")
    while True:
        prefix_length_sql = _common_prefix_length_sql("min(text)", "max(text)")
        suffix_length_sql = _common_prefix_length_sql(
            "min(reverse(text))", "max(reverse(text))"
        )
        group_stats = (
            texts.groupBy("group")
            .agg(
                F.expr("least(count_if(is_a), count_if(NOT is_a)) AS partners"),
                F.expr(f"{prefix_length_sql} AS head"),
                F.expr(
                    f"least({prefix_length_sql} + {suffix_length_sql}, min(length(text))) AS shared"
                ),
                F.expr("max(length(text)) AS longest"),
            )
            .filter("partners > 0")
        )
        classified = materialize(
            salted_join(texts, group_stats, ["group"], spread_by=["id"]).selectExpr(
                *(
                    "id",
                    "is_a",
                    "group",
                    "substr(text, head + 1, length(text) - shared) AS text",
                ),
                f"partners <= {CROWDED_CUBE} AS is_small",
                f"longest - shared <= {_SHORT_TEXT_LENGTH} AS is_short",
            )
        )
        yield classified.filter("is_small").select("id", "is_a", "group")
        # Positions past the end of the string delete nothing.
        deletion_variant_sql = (
            "left(text, i - 1) || substr(text, i + 1, j - i - 1) || substr(text, j + 1)"
        )
        yield (
            classified.filter("is_short AND NOT is_small")
            .selectExpr("*", "explode(sequence(1, length(text) + 1)) AS i")
            .selectExpr("*", "explode(sequence(i + 1, length(text) + 2)) AS j")
            .selectExpr("id", "is_a", f"xxhash64(group, {deletion_variant_sql})")
        )
        if (long_texts := classified.filter("NOT is_small AND NOT is_short")).isEmpty():
            return
        texts = materialize(_regroup_by_segment(long_texts).distinct())


def _common_prefix_length_sql(min_text: str, max_text: str) -> str:
    """Build SQL for the common prefix length of two strings. All strings that sort between them share that prefix."""
    char_matches_sql = f"zip_with(split({min_text}, ''), split({max_text}, ''), (one, other) -> one <=> other)"
    return f"int(coalesce(nullif(array_position({char_matches_sql}, false), 0) - 1, length({min_text})))"


def _regroup_by_segment(texts: DataFrame) -> DataFrame:
    """Regroup strings by a shared segment (one of three) and remove that segment.

    Two edits leave at least one segment of a ``b`` string intact, with no more edits before it than there are
    segments before it, and likewise after it. Each ``a`` string is tried at every such offset. The remainders of a
    matching pair are still within two edits.
    """
    max_shift_sql = f"if(is_a, {_MAX_EDIT_DISTANCE}, 0)"
    return (
        texts.selectExpr(
            "*", f"explode(sequence(-{max_shift_sql}, {max_shift_sql})) AS surplus"
        )
        .selectExpr("*", f"explode(sequence(0, {_MAX_EDIT_DISTANCE})) AS third")
        .selectExpr(
            "*",
            f"explode(sequence(-{max_shift_sql}, {max_shift_sql})) AS shift",
            "length(text) - surplus AS size",
        )
        .filter(
            f"abs(shift) <= third AND abs(surplus - shift) <= {_MAX_EDIT_DISTANCE} - third"
        )
        .selectExpr(
            "*",
            "int(size * third div 3) + shift AS start",
            "int(size * (third + 1) div 3) + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(text)")
        .selectExpr(
            "id",
            "is_a",
            "xxhash64(group, size, third, substr(text, start + 1, stop - start)) AS group",
            "left(text, start) || substr(text, stop + 1) AS text",
        )
    )
