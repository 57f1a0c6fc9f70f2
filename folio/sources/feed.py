"""The change feed: JSON Lines of edition changes, parsed with declared types.

Each feed line is one JSON object naming an edition (``/type/edition``) or a
deletion (``/type/delete``) with its ``key``, ``revision`` and
``last_modified.value``, plus the edition fields that are set.

Lines are parsed once into Spark's ``VARIANT`` type. Top-level fields are
then read by path with their JSON type checked (``schema_of_variant``), so a
value of the wrong type, such as ``"xii"`` pages, becomes null in its own
field without discarding the line. Everything runs as native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.relational import add_computed_once

# Declared top-level fields: name -> Spark type of the value.
EDITION_FIELDS = {
    "title": "string",
    "subtitle": "string",
    "number_of_pages": "bigint",
    "publish_date": "string",
    "authors": "array<struct<key:string>>",
    "genres": "array<string>",
    "subjects": "array<string>",
    "publishers": "array<string>",
    "languages": "array<struct<key:string>>",
    "isbn_13": "array<string>",
    "works": "array<struct<key:string>>",
    "physical_format": "string",
    "source_records": "array<string>",
}
# Top-level fields a feed line may carry and their JSON type family.
DECLARED_FAMILIES = {
    "key": "string",
    "type": "object",
    "revision": "integer",
    "last_modified": "object",
    "notes": "string",
    **{name: ("array" if t.startswith("array") else "integer" if t == "bigint" else "string")
       for name, t in EDITION_FIELDS.items()},
}
FEED_COLUMNS = ["line_id", "file_id", "arrived_at", "type", "key", "revision", "last_modified",
                *EDITION_FIELDS, "corrupt_record"]
EDITION = "/type/edition"
DELETE = "/type/delete"


def cleaned_text(line: Column) -> Column:
    """Line text without a leading byte-order mark, outer white space and one trailing comma."""
    t = F.regexp_replace(line, "^\\x{FEFF}", "")
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    return F.regexp_replace(t, r"(?<=\S)\s*,$", "")


# Leading word of ``schema_of_variant`` -> JSON type family; any other
# leading word (DECIMAL, DOUBLE, FLOAT) is a non-integer number.
_FAMILY_OF_TYPE = {
    "STRING": "string", "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer",
    "TINYINT": "integer", "ARRAY": "array", "OBJECT": "object", "VOID": "null", "BOOLEAN": "boolean",
}


def json_family(value: Column) -> Column:
    """JSON type family of a variant: string, integer, number, boolean, array, object or null.

    The variant's type name is computed once and its leading word looked up
    in a literal map, which keeps the generated code small.
    """
    lookup = F.create_map(*[x for k, fam in _FAMILY_OF_TYPE.items() for x in (F.lit(k), F.lit(fam))])
    word = F.substring_index(F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1)
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(lookup, word), F.lit("number")))


def _is_family(value: Column, family: str) -> Column:
    """``json_family(value) == family`` without looking the family up."""
    name = F.schema_of_variant(value)
    if family in ("array", "object"):
        return name.startswith(f"{family.upper()}<")
    return name.isin([word for word, own in _FAMILY_OF_TYPE.items() if own == family])


def with_variant(lines: DataFrame) -> DataFrame:
    """Add ``text`` (cleaned line), ``v`` (parsed variant) and ``is_object``.

    A line is one JSON object when its cleaned text starts with ``{``, ends
    with ``}`` and parses as the only element of a list (the parser alone stops
    behind the first object). Anything else is null, truncated text and duplicate
    keys included.
    """
    df = add_computed_once(lines, "text", cleaned_text(F.col("line")))
    text = F.col("text")
    listed = F.when(text.startswith("{") & text.endswith("}"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    df = add_computed_once(df, "listed", listed)
    single = F.try_variant_get("listed", "$[1]", "variant").isNull()
    df = add_computed_once(df, "v", F.when(single, F.try_variant_get("listed", "$[0]", "variant"))).drop("listed")
    return df.withColumn("is_object", F.col("v").isNotNull())


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _typed_field(v: Column, name: str, spark_type: str, family: str) -> Column:
    raw = _field(v, name)
    return F.when(_is_family(raw, family), F.try_variant_get(raw, "$", spark_type))


def parse_feed_lines(lines: DataFrame, keep: Sequence[str] = ("line_id", "file_id", "arrived_at")) -> DataFrame:
    """One row per non-empty feed line with its fields read by declared type.

    Malformed lines keep a row whose parsed fields are null and whose
    ``corrupt_record`` holds the line text. ``last_modified`` is read from
    ISO text in UTC, independent of the session time zone. ``keep`` names the input
    columns to carry along.
    """
    return with_variant(lines).where(F.col("text") != "").select(*keep, *_parsed_fields())


def _parsed_fields() -> list[Column]:
    """The declared fields and ``corrupt_record``, from the columns of :func:`with_variant`."""
    v = F.col("v")
    modified_text = F.when(_is_family(_field(v, "last_modified"), "object"),
                           F.try_variant_get(v, "$.last_modified.value", "string"))
    type_key = F.when(_is_family(_field(v, "type"), "object"), F.try_variant_get(v, "$.type.key", "string"))
    parsed = {
        "type": type_key,
        "key": _typed_field(v, "key", "string", "string"),
        "revision": _typed_field(v, "revision", "bigint", "integer"),
        "last_modified": F.concat(modified_text, F.lit("Z")).try_cast("timestamp"),
        **{name: _typed_field(v, name, t, DECLARED_FAMILIES[name]) for name, t in EDITION_FIELDS.items()},
    }
    return [*(c.alias(name) for name, c in parsed.items()), F.when(~F.col("is_object"), F.col("line")).alias("corrupt_record")]


def feed_records(parsed: DataFrame) -> DataFrame:
    """Parsed lines that can be applied: not corrupt, with a key and a revision."""
    return parsed.where(F.col("corrupt_record").isNull() & F.col("key").isNotNull()
                        & F.col("revision").isNotNull())


def _declared_family_map() -> Column:
    return F.create_map(*[x for k, fam in DECLARED_FAMILIES.items() for x in (F.lit(k), F.lit(fam))])


def line_reasons(lines: DataFrame) -> DataFrame:
    """Every feed line with ``reason``: the first check it fails, or null.

    Checks in order: ``empty``, ``malformed``, ``missing_key`` (key absent,
    null or not text, or revision absent or not an integer) and ``bad_type``
    (a declared field present with another JSON type; JSON null is allowed).
    The type check walks the line's top-level fields once with ``exists``.
    """
    return _judged(lines).drop("text", "v", "is_object", "fields")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its ``reason`` and its parsed fields, from one parse. Jobs that
    need both store this once."""
    return _judged(lines).select(*lines.columns, "reason", *_parsed_fields())


def _judged(lines: DataFrame) -> DataFrame:
    df = add_computed_once(with_variant(lines), "fields",
                           F.when(F.col("is_object"), F.from_json(F.col("text"), "map<string,variant>")))
    declared = _declared_family_map()
    fields = F.col("fields")
    key_ok = json_family(F.try_element_at(fields, F.lit("key"))) == "string"
    revision_ok = json_family(F.try_element_at(fields, F.lit("revision"))) == "integer"

    def mistyped(entry: Column) -> Column:
        expected = F.try_element_at(declared, entry["key"])
        return F.coalesce(expected.isNotNull() & ~json_family(entry["value"]).isin(expected, F.lit("null")),
                          F.lit(False))

    any_wrong = F.exists(F.map_entries(fields), mistyped)
    reason = (F.when(F.col("text") == "", "empty")
              .when(~F.col("is_object"), "malformed")
              .when(~F.coalesce(key_ok & revision_ok, F.lit(False)), "missing_key")
              .when(any_wrong, "bad_type"))
    return df.withColumn("reason", reason)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be applied, each with its reason and original text."""
    return (line_reasons(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file_id", "line_no", "reason", "line"))


def route_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Store every line in one of two tables: ``<folder>/table=quarantine`` for faulty
    ones, with their reason, and ``<folder>/table=changes`` for those that flow on. Both
    are written in one pass. Returns the stored quarantine."""
    checked = line_reasons(lines).select("line_id", "file_id", "line_no", "arrived_at", "reason", "line")
    target = F.when(F.col("reason").isNull(), "changes").otherwise("quarantine")
    checked.withColumn("table", target).write.partitionBy("table").parquet(folder)
    stored = lines.sparkSession.read.schema(checked.schema.add("table", "string")).parquet(folder)
    return stored.where("table = 'quarantine'").select("line_id", "file_id", "line_no", "reason", "line")


def field_types(lines: DataFrame) -> DataFrame:
    """One row per (line, top-level field) of valid JSON objects with the field's family."""
    df = with_variant(lines).where(F.col("is_object"))
    fields = F.from_json(F.col("text"), "map<string,variant>")
    return (df.select("line_id", F.explode(fields).alias("field", "value"))
            .select("line_id", "field", json_family(F.col("value")).alias("family")))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Top-level fields seen in the feed, whether declared and how often mistyped."""
    expected = F.try_element_at(_declared_family_map(), F.col("field"))
    wrong = (F.col("family") != "null") & (F.col("family") != expected)
    return (field_types(lines)
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.first(expected.isNotNull()).alias("declared"),
                 F.sum(F.when(expected.isNotNull(), wrong.cast("long"))).alias("wrong_type"))
            .select("field", "lines", "declared",
                    F.when(F.col("declared"), F.coalesce(F.col("wrong_type"), F.lit(0))).alias("wrong_type")))


def validate_feed_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each feed file with its announced line count and find re-sends.

    A file is a re-send of an earlier-published file when both received the
    same number of lines with the same text at every line number. Instead of
    comparing files pairwise, each file is summarised by an order-aware
    fingerprint (count plus two independent sums of per-line hashes of
    ``line_no`` and text); files with equal fingerprints form a group, and a
    window over each group (small: the copies of one file) picks the earliest
    earlier file. Every aggregate is partial, so a hot file costs one row per
    task before the shuffle.
    """
    per_line = lines.select(
        "file_id",
        F.xxhash64(F.col("line_no"), F.col("line")).alias("h1"),
        F.hash(F.col("line"), F.col("line_no")).cast("long").alias("h2"),
    )
    received = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("s1"),
        F.sum("h2").alias("s2"),
    )
    listed = files.select("file_id", "file_name", "published_at", "declared_lines")
    joined = listed.join(received, "file_id", "full_outer")
    status = (F.when(F.col("declared_lines").isNull(), "unknown")
              .when(F.coalesce(F.col("received_lines"), F.lit(0)) == 0, "missing")
              .when(F.col("received_lines") < F.col("declared_lines"), "short")
              .when(F.col("received_lines") > F.col("declared_lines"), "over")
              .otherwise("complete"))
    # Strictly earlier publication: a range frame over the publication instant.
    same = (Window.partitionBy("received_lines", "s1", "s2")
            .orderBy(F.unix_micros("published_at"))
            .rangeBetween(Window.unboundedPreceding, -1))
    eligible = F.col("published_at").isNotNull() & F.col("received_lines").isNotNull()
    first_earlier = F.min(F.when(eligible, F.struct("published_at", "file_id"))).over(same)["file_id"]
    return joined.select(
        "file_id", "file_name", "published_at", "declared_lines",
        F.coalesce(F.col("received_lines"), F.lit(0)).alias("received_lines"),
        status.alias("status"),
        F.when(F.col("published_at").isNotNull() & F.col("received_lines").isNotNull(),
               first_earlier).alias("resend_of"),
    )
