"""JSON bodies and envelopes.

Spark's JSON readers re-format numbers (0.0007 comes back as 7.0E-4), but bronze
keeps each measure as the token text the API sent.  body_measures therefore
takes the structure from from_json and the numeric token text straight from the
body, both JVM-side.  Where a body repeats a name, at any depth, its tokens are
walked in order to find the value that belongs to the top-level field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schemas import BODY_TEXT, MEASURE_FIELDS

_NUMBER_TOKEN = r'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
# A string, a mark of structure, or a bare value (number, true, false, null).
_TOKEN = r'"(?:[^"\\]|\\.)*+"|[{}\[\]:,]|[^\s{}\[\]:,"]++'
_FOUND = "array<struct<name:string,value:string>>"


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object, white space around it aside.

    Spark's parser stops at the end of the first value.  Put in brackets, the
    text has to be a whole array, and one with a single object in it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    held = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    return F.coalesce((F.size(held) == 1) & F.get(held, F.lit(0)).isNotNull(), F.lit(False))


def top_level_string(text: Column | str, name: str) -> Column:
    """The string that a JSON object's top-level field holds, unescaped; NULL for other types and other texts.

    Of a repeated name the last value counts.
    """
    t = F.col(text) if isinstance(text, str) else text
    value = F.from_json(t, f"`{name}` variant")[name]
    is_string = F.schema_of_variant(value) == "STRING"
    # Most bodies lack the name, and need no parser to tell.
    return F.when(t.contains(name) | t.contains("\\"), F.when(is_string & is_json_object(t), value.cast("string")))


# Without it a body whose nested objects repeat a name has no readable fields.
REPEATED_NAMES_CONF = "spark.sql.variant.allowDuplicateKeys"


def body_fields(text: Column) -> Column:
    """The distinct (field_name, json_type) pairs of a body's top-level fields; NULL when it is not a JSON object.

    A name that a body repeats with values of several types gives one pair for
    each.  The session must have REPEATED_NAMES_CONF set to true.
    """
    held = F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>"), F.lit(0))

    def pair(entry: Column) -> Column:
        kind = F.coalesce(F.regexp_extract(F.schema_of_variant(entry["value"]), "^[A-Z]+", 0), F.lit("VOID"))
        named = F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind)).when(kind == "VOID", "null")
        return F.struct(entry["key"].alias("field_name"), named.otherwise("number").alias("json_type"))

    return F.when(is_json_object(text), F.array_distinct(F.transform(F.map_entries(held), pair)))


def top_level_tokens(text: Column) -> Column:
    """(name, value) of each top-level field of a JSON object, in order, both as the body wrote them.

    An object or array as a value gives its opening bracket alone.
    """

    def step(state: Column, token: Column) -> Column:
        opens, closes = token.isin("{", "["), token.isin("}", "]")
        top = state["depth"] == 1
        is_value = top & state["after_colon"] & ~closes
        entry = F.array(F.struct(state["name"].alias("name"), token.alias("value")))
        return F.struct(
            (state["depth"] + opens.cast("int") - closes.cast("int")).alias("depth"),
            F.when(top & ~state["after_colon"] & token.startswith('"'), token).otherwise(state["name"]).alias("name"),
            F.when(top, token == ":").otherwise(F.lit(False)).alias("after_colon"),
            F.when(is_value, F.concat(state["found"], entry)).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(
        F.lit(0).alias("depth"),
        F.lit("").alias("name"),
        F.lit(False).alias("after_colon"),
        F.array().cast(_FOUND).alias("found"),
    )
    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), start, step, lambda state: state["found"])


def number_text(text: Column, name: str) -> Column:
    """The text of the number that a body's top-level field `name` holds; '' where it holds none."""
    quoted = F.lit(f'"{name}"')
    own = F.filter(top_level_tokens(text), lambda field: field["name"] == quoted)
    last = F.regexp_extract(F.coalesce(F.try_element_at(own, F.lit(-1))["value"], F.lit("")), r"^-?[0-9].*", 0)
    repeated = F.length(F.replace(text, quoted, F.lit(""))) < F.length(text) - len(name) - 2
    return F.when(repeated, last).otherwise(F.regexp_extract(text, _NUMBER_TOKEN.format(name=name), 1))


def body_measures(text: Column | str) -> Column:
    """The six measures of a body as text, or NULL when the body is not a JSON object.

    A string value gives its contents, a number its text as written, and an
    absent name or JSON null gives NULL.  Other fields are ignored.  Of a
    repeated name the last value counts.  A number's written text is used only
    when it denotes what from_json found, else from_json's text stands.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.from_json(t, BODY_TEXT)
    fields = []
    for name in MEASURE_FIELDS:
        raw = number_text(t, name)
        leaf = parsed[name]
        same = F.coalesce(raw.try_cast("double") == leaf.try_cast("double"), F.lit(False))
        fields.append(F.when(leaf.isNotNull(), F.when((raw != "") & same, raw).otherwise(leaf)).alias(name))
    return F.when(is_json_object(t), F.struct(*fields))


def envelope_json(
    media_id: Column, endpoint: Column, status_code: Column, ingested_at: Column, response_text: Column
) -> Column:
    """One bronze envelope as JSON text, nulls written explicitly.

    response_json is the body itself when it is a JSON object (so numbers stay
    as written), else null.
    """
    head = F.to_json(
        F.struct(
            media_id.alias("media_id"),
            endpoint.alias("endpoint"),
            status_code.cast("int").alias("status_code"),
            ingested_at.alias("ingested_at"),
            response_text.alias("response_text"),
        ),
        {"ignoreNullFields": "false"},
    )
    # Line breaks between the tokens of a body would break the one-line envelope.
    one_line = F.trim(F.regexp_replace(response_text, r"[\r\n]+", " "))
    body = F.when(is_json_object(response_text), one_line).otherwise(F.lit("null"))
    return F.concat(head.substr(F.lit(1), F.length(head) - 1), F.lit(',"response_json":'), body, F.lit("}"))
