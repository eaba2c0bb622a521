"""Format conversations for training: one text each, with a loss mask.

A message is a list of typed parts. Each part is visited in order: text is
escaped, an image, audio clip or document leaves a placeholder, its reference
and the number of tokens it will expand to. Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
OTHER_FIELDS = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
PARTS = "array<struct<kind: string, text: string, %s>>" % ", ".join(f"{k}: {v}" for k, v in OTHER_FIELDS.items())
MEDIA = ("image", "audio", "document")
#: Tokens of media: an image has one per square patch of this many pixels a side.
IMAGE_PATCH, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024
#: What a tokenizer or template could take for control: ``<|``, ``<s>``, ``</s>``,
#: ``[INST]`` and ``[/INST]``, with any backslashes after the first character.
_FIRST, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def text_part(text: Column) -> Column:
    """The parts of a message that is just text."""
    others = [F.lit(None).cast(kind).alias(name) for name, kind in OTHER_FIELDS.items()]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *others))


def _visit(part: Column) -> Column:
    """What a part puts into the text."""
    return F.when(part["kind"].isin(*MEDIA), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _tokens(part: Column) -> Column:
    """How many tokens a medium's placeholder will expand to; unknown sizes count as 0."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    count = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .otherwise(part["pages"] * TOKENS_PER_PAGE)
    )
    return F.coalesce(count.cast("long"), F.lit(0))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from messages (``conv_id``, ``turn``, ``role``, ``parts``).

    * ``formatted``: every turn as ``<|turn|>role<|body|>parts<|end|>``;
    * ``loss``: for every turn, where in it the text to learn starts and how many
      characters it has, 0 for roles other than ``trained_role``;
    * ``attachments``: the media in order, with turn, part, kind, ``ref`` and tokens.

    Turns follow ``turn``, then role and text; repeated rows stay repeated. A null
    role or text is empty, null ``parts`` are none, parts of an unknown kind are
    text, and messages with a null ``conv_id`` form one conversation. Several text
    parts are joined by line ends. Turns are rendered before they are gathered, so
    only the joining of one conversation, whose text is one value, is left to one task.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    media = F.filter(
        F.transform(
            parts,
            lambda p, i: F.struct(
                F.col("turn").alias("turn"), i.alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")
            ),
        ),
        lambda m: m["kind"].isin(*MEDIA),
    )
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(BODY))
    turn = (
        messages.select("conv_id", "turn", "role", head.alias("head"), F.array_join(F.transform(parts, _visit), "\n").alias("body"), media.alias("media"))
        .select(
            "conv_id",
            F.struct(
                "turn",
                F.concat("head", "body", F.lit(END)).alias("text"),
                F.struct(
                    F.char_length("head").alias("start"),
                    F.when(F.col("role") == trained_role, F.char_length("body")).otherwise(0).alias("length"),
                ).alias("loss"),
                "media",
            ).alias("turn"),
        )
    )
    turns = turn.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.select(
        "conv_id",
        F.array_join("turns.text", "").alias("formatted"),
        F.col("turns.loss").alias("loss"),
        F.flatten("turns.media").alias("attachments"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Take formatted conversations apart again: adds ``turns``, each with ``role``,
    its ``text`` and ``learned``, the text under the loss mask, all unescaped.
    Media show as their placeholders."""
    pieces = F.split("formatted", r"(?=<\|turn\|>)")
    return formatted.withColumn(
        "turns",
        F.transform(
            F.arrays_zip(pieces.alias("text"), "loss"),
            lambda p: F.struct(
                unescape(F.regexp_extract(p["text"], r"(?s)^<\|turn\|>(.*?)<\|body\|>", 1)).alias("role"),
                unescape(F.regexp_extract(p["text"], r"(?s)<\|body\|>(.*)<\|end\|>$", 1)).alias("text"),
                unescape(F.substring(p["text"], p["loss"]["start"] + 1, p["loss"]["length"])).alias("learned"),
            ),
        ),
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Check values of every formatted conversation, read back from its text:
    ``conv_id``, ``n_turns``, a digest of roles and texts, the number of
    characters to learn and their digest, and the length of the whole."""
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("turns.learned", "")
    return read_turns(format_chats(messages)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
