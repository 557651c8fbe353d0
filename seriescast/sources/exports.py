"""Read, write and validate JSON-lines exports with one object per entity and one field per day.

Lines are parsed into maps instead of using schema inference, so an unexpected field cannot widen the
schema, an invalid value cannot change the type of its column, and a malformed line affects no others.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)

from seriescast.functions.dates import DATE_PREFIX, find_date_headers, parse_header_date
from seriescast.functions.numeric import parse_count
from seriescast.operators.keys import all_not_null
from seriescast.operators.wide import WideCounts
from seriescast.workspace import materialize, new_scratch_path, write_and_reload

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches an unquoted number with a fraction or an exponent in a field whose name ends in a digit.
_UNQUOTED_DECIMAL_PATTERN = (
    r'([0-9]"\s*:\s*)(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
)


@dataclass(frozen=True)
class ExportSource:
    """A JSON-lines source. ``paths`` maps each measure to its files; ``ids`` are the fields to keep."""

    paths: Mapping[str, str]
    ids: Sequence[str]
    prefix: str = DATE_PREFIX

    def load(
        self, spark: SparkSession, condition: Column | None = None
    ) -> dict[str, WideCounts]:
        """Load each measure's counts, parsed once and materialized, then filtered by ``condition``."""
        return {
            measure: parse_counts(read_lines(spark, path), self.ids, self.prefix).where(
                condition
            )
            for measure, path in self.paths.items()
        }


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to the new directory ``path``."""
    lines.select("line").write.text(path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, a map of the line's top-level fields; null unless it is a single JSON object."""
    # Quoting preserves a number's original text; the parser would turn 12345678.9 into 1.23456789E7,
    # and 1e3 into 1000.0.
    quoted_line = regexp_replace("line", _UNQUOTED_DECIMAL_PATTERN, '$1"$2"')
    # Spark's parser stops after the first value and ignores what follows. To detect trailing text,
    # wrap the line in an array that ends with a sentinel that the line cannot contain.
    sentinel = xxhash64("line").cast("string")
    wrapped = concat(lit("["), quoted_line, lit(',{"end":"'), sentinel, lit('"}]'))
    values = col("values")
    is_single_value = (size(values) == 2) & (get(values, 1)["end"] == sentinel)
    # Filters are not pushed down past a generator, so downstream filters do not repeat the parse.
    fields = explode_outer(when(is_single_value, F.slice(values, 1, 1)))
    return lines.withColumn(
        "values", from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    ).select(*lines.columns, fields.alias("fields"))


def deduplicate_fields() -> Column:
    """Return the ``fields`` map with only the first value of each duplicate key."""
    empty_map = create_map().cast("map<string, string>")
    return map_zip_with("fields", empty_map, lambda name, value, _: value)


def is_blank() -> Column:
    return col("line").rlike(r"\A[ \t]*\z")


def discover_dates(
    parsed: DataFrame, prefix: str = DATE_PREFIX
) -> tuple[dict[datetime.date, str], DataFrame]:
    """Return the date fields found in any object, and ``parsed`` materialized in the same pass.

    Each task reports a set of dates, so the observed metric is bounded by the number of distinct
    dates and is unaffected by task retries.
    """
    # The aggregate needs one row per field name. arrays_zip puts the parsed line in the first row only.
    field_names = coalesce(map_keys("fields"), array())
    exploded = inline(arrays_zip(array(struct("*")), field_names)).alias(
        "parsed", "name"
    )
    observation = Observation()
    observed = (
        parsed.select(exploded)
        .select("parsed", parse_header_date(col("name"), prefix).alias("date"))
        .observe(observation, collect_set("date").cast("array<string>").alias("dates"))
        .where(col("parsed").isNotNull())
        .select("parsed.*")
    )
    materialized = write_and_reload(
        observed, new_scratch_path(parsed.sparkSession, "objects")
    )
    headers = [prefix + date.replace("-", "_") for date in observation.get["dates"]]
    return find_date_headers(headers, prefix), materialized


def parse_counts(
    lines: DataFrame, ids: Sequence[str], prefix: str = DATE_PREFIX
) -> WideCounts:
    """Parse the ``ids`` and counts of every object; invalid or missing counts are null."""
    return parse_export(lines, ids, prefix)[0]


def parse_export(
    lines: DataFrame, ids: Sequence[str], prefix: str = DATE_PREFIX
) -> tuple[WideCounts, DataFrame]:
    """Return the counts, as in ``parse_counts``, and the malformed lines.

    A ``line`` is malformed if it is neither blank nor a single JSON object. The lines are read and
    parsed once, in a pass that both materializes their fields and discovers the dates.
    """
    malformed_line = when(col("fields").isNull() & ~is_blank(), col("line")).alias(
        "line"
    )
    id_columns = [col("fields")[name].alias(name) for name in ids]
    parsed = parse_lines(lines).select(*id_columns, "fields", malformed_line)
    headers, parsed = discover_dates(parsed, prefix)
    valid_df = parsed.where(col("fields").isNotNull())
    counts_df = valid_df.select(
        *ids, _align_counts_to_headers(list(headers.values())).alias("counts")
    )
    return WideCounts(counts_df, tuple(headers)), parsed.select("line").dropna()


def _align_counts_to_headers(headers: Sequence[str]) -> Column:
    """Return an array with one count per header, in header order.

    Spark map lookups are linear scans, so a single ``map_zip_with`` is faster than a lookup per header.
    """
    positions = from_json(
        lit(json.dumps({header: position for position, header in enumerate(headers)})),
        "map<string, int>",
    )
    cells = map_zip_with(
        positions,
        "fields",
        lambda _, position, text: struct(
            position.alias("position"), text.alias("text")
        ),
    )
    date_cells = F.filter(map_values(cells), lambda cell: cell["position"].isNotNull())
    return transform(sort_array(date_cells)["text"], parse_count)


def summarize_headers(lines: DataFrame, prefix: str = DATE_PREFIX) -> DataFrame:
    """Return one row per ``measure`` and field name that starts with ``prefix``.

    Each row has the parsed date, the number of lines with the field and the number of measures with it.
    """
    headers = explode(array_distinct(map_keys("fields"))).alias("header")
    return (
        parse_lines(lines)
        .select("measure", headers)
        .where(col("header").startswith(prefix))
        .groupBy("measure", "header")
        .agg(
            parse_header_date(col("header"), prefix).alias("date"),
            count("*").alias("n_lines"),
        )
        .withColumn("n_measures", count("*").over(Window.partitionBy("header")))
    )


def validate_lines(
    lines: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    prefix: str = DATE_PREFIX,
) -> DataFrame:
    """Return a ``status`` and field counts for each row of ``measure``, ``line_id`` and ``line``.

    The first occurrence of each text and of each key is found by aggregation and joined back on the
    line ID. This avoids skew: no single task receives every copy of a heavily duplicated line.
    """
    join_keys = ["measure", "line_id"]
    profiles = materialize(_profile_lines(lines, keys, labels, prefix))

    def flag_first_occurrences(flag_column: str, *group_columns: str) -> DataFrame:
        first_lines = profiles.groupBy("measure", *group_columns).agg(
            F.min("line_id").alias("line_id")
        )
        return first_lines.select(*join_keys, lit(True).alias(flag_column))

    status = (
        when(col("is_blank"), "blank")
        .when(col("n_usable").isNull(), "malformed")
        .when(~all_not_null(keys), "no_key")
        .when(col("new_text").isNull(), "repeat")
        .when(col("new_key").isNull(), "conflict")
        .otherwise("ok")
    )
    return (
        profiles.join(flag_first_occurrences("new_text", "digest"), join_keys, "left")
        .join(flag_first_occurrences("new_key", *keys), join_keys, "left")
        .select(*join_keys, status.alias("status"), "n_usable", "n_bad", "n_stray")
    )


def _profile_lines(
    lines: DataFrame, keys: Sequence[str], labels: Sequence[str], prefix: str
) -> DataFrame:
    def classify_field(name: Column, value: Column) -> Column:
        return (
            when(
                parse_header_date(name, prefix).isNull(),
                when(~name.isin(*keys, *labels), "stray"),
            )
            .when(parse_count(value).isNotNull(), "usable")
            .when(value.isNotNull(), "bad")
        )

    def count_fields(kind: str) -> Column:
        return array_size(F.filter("kinds", lambda x: x == kind)).alias(f"n_{kind}")

    return (
        parse_lines(lines)
        .withColumn(
            "kinds", map_values(transform_values(deduplicate_fields(), classify_field))
        )
        .select(
            "measure",
            "line_id",
            *[col("fields")[name].alias(name) for name in keys],
            sha2("line", 256).alias("digest"),
            is_blank().alias("is_blank"),
            *map(count_fields, ("usable", "bad", "stray")),
        )
    )
