"""Chat formatting: records of any known layout become turns, and turns become one marked-up text.

A record's layout is recognised by a fingerprint, the hash of its nested field
paths, and each fingerprint selects a declarative mapping to turns. Fields that
no layout knows, such as ids or scores, do not count. Turns are
then written between control strings that texts cannot contain: inside a text
every ``<|`` is written ``<||``, so the result can be read back exactly.
Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

TURNS = "array<struct<turn: bigint, role: string, text: string>>"

#: Field paths of a layout in alphabetical order, those inside a list in angle brackets, and the SQL expression
#: that turns such a ``record`` into (turn, role, text) structs. ``{f}`` reads a field as text.
LAYOUTS = {
    "role,text,turn": "array(struct(variant_get(record, '$.turn', 'bigint') as turn, {role} as role, {text} as text))",
    "prompt,response": "array(struct(0L, 'user', {prompt}), struct(1L, 'assistant', {response}))",
    "instruction,output": "array(struct(0L, 'user', {instruction}), struct(1L, 'assistant', {output}))",
    "input,instruction,output": (
        "array(struct(0L, 'user', concat_ws('\\n\\n', {instruction}, nullif({input}, ''))), struct(1L, 'assistant', {output}))"
    ),
    # The last field repeats the others as one prompt.
    "input,instruction,output,text": (
        "array(struct(0L, 'user', concat_ws('\\n\\n', {instruction}, nullif({input}, ''))), struct(1L, 'assistant', {output}))"
    ),
    "messages<content,role>": (
        "transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'),"
        " (m, i) -> struct(cast(i as bigint), m.role, m.content))"
    ),
    "conversations<from,value>": (
        "transform(variant_get(record, '$.conversations', 'array<struct<from: string, value: string>>'),"
        " (m, i) -> struct(cast(i as bigint), case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, m.value))"
    ),
}


def field_paths(record: Column) -> Column:
    """The paths of those fields of a variant that some layout knows, in the form of the LAYOUTS. Null fields count."""
    lists = dict(layout.rstrip(">").split("<") for layout in LAYOUTS if "<" in layout)
    plain = {name for layout in LAYOUTS if "<" not in layout for name in layout.split(",")}
    has = lambda value, name: F.try_variant_get(value, f"$.{name}", "variant").isNotNull()
    found = []
    for name in sorted(plain | set(lists)):
        path = F.lit(name)
        if name in lists:
            items = F.try_variant_get(record, f"$.{name}", "array<variant>")
            within = lambda field: F.exists(items, lambda item: has(item, field))
            inner = [F.when(within(field), F.lit(field)) for field in lists[name].split(",")]
            path = F.concat(path, F.lit("<"), F.concat_ws(",", *inner), F.lit(">"))
        found.append(F.when(has(record, name), path))
    return F.concat_ws(",", *found)


def known_layout(record: Column) -> Column:
    """Whether ``to_turns`` can read a record: it is null, has an empty message list, or is in one of the LAYOUTS."""
    paths = field_paths(record)
    return record.isNull() | paths.endswith("<>") | F.xxhash64(paths).isin([F.xxhash64(F.lit(layout)) for layout in LAYOUTS])


def unknown_records(records: DataFrame) -> DataFrame:
    """The rows of ``records`` that ``to_turns`` leaves out, with their known ``field_paths``, for a table of rejects."""
    return records.where(~known_layout(F.col("record"))).withColumn("field_paths", field_paths(F.col("record")))


def to_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) from (conv_id, record), ``record`` being a variant in one of the LAYOUTS.

    Unknown fields beside those of a layout change nothing. Records of no known
    layout give no turns here; ``unknown_records`` returns them. A null record
    and a null or empty message list have no turns.
    """
    fingerprint = F.xxhash64(field_paths(F.col("record")))
    chosen = F.when(F.col("record").isNull(), F.lit(None).cast(TURNS))
    for layout, mapping in LAYOUTS.items():
        names = layout.replace("<", ",").replace(">", "").split(",")
        turns = mapping.format(**{n: f"variant_get(record, '$.{n}', 'string')" for n in names})
        chosen = chosen.when(F.col("fingerprint") == F.xxhash64(F.lit(layout)), F.expr(turns).cast(TURNS))
    return records.select("conv_id", "record", fingerprint.alias("fingerprint")).select("conv_id", F.inline(chosen))


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans), one row per conversation of ``turns`` (conv_id, turn, role, text).

    Turns come in order of ``turn``; ties are ordered by role and text, and
    repeated rows stay. Null roles and texts count as empty. A line break in a
    role is written ``<|n|>``. ``loss_spans`` marks the assistant texts as
    (start, length) in characters of ``formatted``, start counted from 1.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    piece = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), head.alias("head"), body.alias("body"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("t"))
    spans = F.expr(
        f"aggregate(t, struct(1L as at, cast(array() as array<struct<start: bigint, length: bigint>>) as spans), (a, x) -> struct("
        f" a.at + length(x.head) + length(x.body) + {len(END) + 1} as at,"
        f" if(x.role = 'assistant', array_append(a.spans, struct(a.at + length(x.head) as start, cast(length(x.body) as bigint) as length)), a.spans) as spans"
        f")).spans"
    )
    return chats.select(
        "conv_id",
        F.array_join(F.transform("t", lambda x: F.concat(x["head"], x["body"], F.lit(END + "\n"))), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, loss_text) read back from (conv_id, formatted, loss_spans): the inverse of ``format_chats``.

    ``turns`` holds (role, text) structs and ``loss_text`` joins the texts under the loss mask.
    """
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)
    turn = lambda p: F.struct(
        unescaped(F.replace(F.substring_index(p, "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescaped(
            F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 2 - len(END))
        ).alias("text"),
    )
    masked = F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"].cast("int"), s["length"].cast("int"))))
    return chats.select("conv_id", "formatted", F.transform(parts, turn).alias("turns"), F.array_join(masked, "").alias("loss_text"))


def chat_digests(records: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of its loss text, both read back from the formatted text."""
    read = read_chats(format_chats(to_turns(records)))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
