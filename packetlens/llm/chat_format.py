"""Convert chat records of different layouts into one training format.

Data sets store chats as a prompt and a response, as an instruction with an
input, or as a list of messages under differing names.  The layout of a record
is told by its fingerprint, a hash of its nested field paths; the fingerprint
selects a declared mapping that reads the record into turns of role and text.
Turns are then written with control marks around them, and each piece of the
output says whether a model is trained on it.

All steps are built-in expressions over one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Fields:
    """A layout with one field, or several joined by an empty line, for each turn."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def paths(self) -> list[str]:
        return [f for _, fields in self.turns for f in fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"`{f}` string" for _, fields in self.turns for f in fields)

    def read(self, record: Column) -> Column:
        def text(fields: tuple[str, ...]) -> Column:
            first, *rest = [F.coalesce(record[f], F.lit("")) for f in fields]
            return F.concat(first, *[F.when(r != "", F.concat(F.lit("\n\n"), r)).otherwise("") for r in rest])

        return F.array(*[F.struct(F.lit(role).alias("role"), text(fields).alias("text")) for role, fields in self.turns])


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages; ``roles`` renames their roles."""

    list_field: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [self.list_field, f"{self.list_field}[].{self.role}", f"{self.list_field}[].{self.text}"]

    @property
    def schema(self) -> str:
        return f"`{self.list_field}` array<struct<`{self.role}`:string,`{self.text}`:string>>"

    def read(self, record: Column) -> Column:
        def role(m: Column) -> Column:
            named = F.coalesce(m[self.role], F.lit(""))
            renamed = named
            for old, new in self.roles.items():
                renamed = F.when(named == old, new).otherwise(renamed)
            return renamed

        return F.transform(record[self.list_field], lambda m: F.struct(role(m).alias("role"), F.coalesce(m[self.text], F.lit("")).alias("text")))


LAYOUTS = (
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
)


# A JSON string with valid escapes.  Possessive, so its length needs no stack.
_STRING = r'(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+'
# Field names with the string that may follow, and strings in lists; quotes are kept.
_VALUES = rf'("{_STRING}"\s*+:\s*+)(?:("){_STRING}("))?+|("){_STRING}(")'

# Spark's JSON reader refuses strings of over 20 million characters by default.
JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def fingerprint(record: Column, layouts=LAYOUTS) -> Column:
    """Hash of those of a JSON record's nested field paths that some layout reads; null if it is not valid JSON.

    Other fields, such as an id, do not change the layout, and neither do values.
    """
    # Texts are emptied first: they can be long, and only names are of interest.
    outline = F.regexp_replace(record, _VALUES, "$1$2$3$4$5")
    valid = F.try_parse_json(outline).isNotNull()
    paths = [F.coalesce(F.json_object_keys(outline), F.array().cast("array<string>"))]
    for name in sorted({layout.list_field for layout in layouts if isinstance(layout, Messages)}):
        items = F.from_json(F.get_json_object(outline, f"$.{name}"), "array<map<string,string>>")
        keys = F.flatten(F.transform(items, F.map_keys))
        paths.append(F.coalesce(F.transform(keys, lambda k: F.concat(F.lit(f"{name}[]."), k)), F.array().cast("array<string>")))
    read = F.array(*[F.lit(p) for p in sorted({p for layout in layouts for p in layout.paths})])
    return F.when(valid, _hash(F.array_intersect(F.concat(*paths), read)))


def canonical_turns(record: Column, layouts=LAYOUTS) -> Column:
    """Turns of a JSON record as ``(role, text)``; null if no layout fits it."""
    found, turns = fingerprint(record, layouts), F.lit(None).cast(TURNS)
    for layout in layouts:
        declared = _hash(F.array(*[F.lit(p) for p in layout.paths]))
        turns = F.when(found == declared, layout.read(F.from_json(record, layout.schema, JSON_OPTIONS)).cast(TURNS)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|`` so that no control mark occurs; ``unescape`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``segments`` and ``formatted``.

    ``segments`` are the pieces of the output as ``(text, loss)``; ``loss`` marks
    what assistants say.  ``formatted`` is their concatenation.  Null text counts
    as empty, a missing role as an empty one, and line breaks in roles become
    spaces.  Records that are null, not JSON or of an unknown layout have null in
    both columns.  Columns already named like the two are replaced.
    """

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(F.translate(turn["role"], "\n", " ")), F.lit("\n"))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(head, F.lit(False)), piece(escape(turn["text"]), turn["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    formatted = records.withColumn("segments", F.flatten(F.transform(canonical_turns(F.col(record)), pieces)))
    return formatted.withColumn("formatted", F.when(F.col("segments").isNotNull(), F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as ``canonical_turns`` gave them."""
    pattern = F.lit(r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n")
    both = F.arrays_zip(F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("role"), F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("text"))
    return F.transform(both, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted chats, read back from the output.

    They show whether every turn, and every text that is trained on, survived
    formatting: ``n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    read = chats.select(
        key, "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        key,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
