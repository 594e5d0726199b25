"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document. Formatting
visits the parts in order, writes text with its control strings escaped, puts
a placeholder for every attachment, and records what each placeholder stands
for and how many tokens it expands to. The result is a list of pieces, each
marked as trained on or not, whose texts joined together are the formatted
conversation. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK = "<|br|>"
# Tells attachments from text until the text is escaped.
MARK = "\x01"

# Tokens that one unit of an attachment expands to: an image tile, a second
# of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
BYTES_PER_TEXT_TOKEN = 4


def escape(text: Column) -> Column:
    """Put one more backslash inside every ``<|``, so that no control string can appear in text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A message of one text part; null text counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def _visit(part: Column) -> Column:
    """A part before escaping: its text with every MARK followed by a dot, or a MARK with the attachment's kind."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    return F.when(kind == "text", F.replace(F.coalesce(part["text"], F.lit("")), F.lit(MARK), F.lit(f"{MARK}."))).otherwise(
        F.concat(F.lit(f"{MARK}("), F.regexp_replace(kind, "[^a-z]", ""), F.lit(")")))


def _body_pieces(body: Column, trained: Column) -> Column:
    """The pieces of a message's visited parts: neighbouring texts escaped as one, placeholders never trained on."""
    def pieces(run: Column) -> Column:
        kind = F.regexp_extract(run, rf"^{MARK}\(([a-z]*)\)", 1)
        attached = run.startswith(f"{MARK}(")
        text = F.when(attached, F.substr(run, F.length(kind) + 4)).otherwise(run)
        return F.array(F.struct(F.when(attached, F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise("").alias("text"),
                                F.lit(False).alias("trained")),
                       F.struct(F.replace(escape(text), F.lit(f"{MARK}."), F.lit(MARK)).alias("text"), trained.alias("trained")))

    return F.filter(F.flatten(F.transform(F.split(body, rf"(?={MARK}\()"), pieces)), lambda p: p["text"] != "")


def _part_tokens(part: Column) -> Column:
    units = F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0))
    tokens = F.ceil(F.octet_length(F.coalesce(part["text"], F.lit(""))) / BYTES_PER_TEXT_TOKEN)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.ceil(units * per_unit)).otherwise(tokens)
    return tokens.cast("long")


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", parts_col: str = "parts",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its pieces, attachments and expanded token count.

    ``parts`` is an array of (kind, text, ref, units); an unknown kind gets a
    placeholder of its own name and counts no units. Messages are ordered by
    turn; equal turns by role and content, and repeated rows all stay. A null
    role is written as empty, null parts as no content. Messages without a
    conversation id form one conversation with a null id.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast("array<struct<kind:string,text:string,ref:string,units:double>>"))
    attached = F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text")
    message = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("body"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                                 _part_tokens(p).alias("n_tokens"))).alias("attachments"),
        F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a + _part_tokens(p)).alias("n_tokens"))

    def pieces(m: Column) -> Column:
        role = F.replace(escape(m["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.concat(F.array(piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False))),
                        _body_pieces(m["body"], m["role"] == trained_role),
                        F.array(piece(F.lit(END), F.lit(False))))

    ordered = messages.select(F.col(conv_col), message.alias("m")).groupBy(conv_col).agg(
        F.sort_array(F.collect_list("m")).alias("messages"))
    return ordered.select(
        conv_col, F.flatten(F.transform("messages", pieces)).alias("pieces"),
        F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments"),
        F.aggregate("messages", F.lit(0).cast("long"), lambda a, m: a + m["n_tokens"]).alias("n_tokens"))


def formatted_text(pieces: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """Read the (role, text) turns back from a formatted conversation."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE_BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(block, F.length(head) + 2)).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def trained_text(pieces: Column) -> Column:
    """All text under the training mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text conversations and summarise what a reader gets back from the output.

    Takes (conv_id, turn, role, text) rows; returns turn counts, digests of the
    parsed turns and of the trained text, and sizes in characters.
    """
    shaped = format_conversations(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = shaped.select("conv_id", "attachments", "n_tokens", formatted_text(F.col("pieces")).alias("formatted"),
                         trained_text(F.col("pieces")).alias("trained")).withColumn(
        "turns", parse_turns(F.col("formatted")))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "n_tokens",
        F.size("attachments").cast("long").alias("n_attachments"))
