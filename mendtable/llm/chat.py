"""Turn chat records of differing layouts into one training format with a loss mask.

A record is a JSON object.  The set of those nested field paths that layouts use is hashed into a fingerprint,
which selects the declared layout that says where roles and texts stand.  Other fields don't matter.  The format marks turns with control strings.
Control strings inside texts are escaped, so no text can open or close a turn, and every chat reads back
exactly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
from pyspark.sql import DataFrame

#: Layouts: (list of turns, role field, text field), or the fields that make up each role's only turn.
LAYOUTS: dict[str, tuple[str, str, str] | dict[str, list[str]]] = {
    "messages": ("messages", "role", "content"),
    "conversations": ("conversations", "from", "value"),
    "prompt": {"user": ["prompt"], "assistant": ["response"]},
    "instruction": {"user": ["instruction", "input"], "assistant": ["output"]},
    "system prompt": {"system": ["system"], "user": ["prompt"], "assistant": ["response"]},
}
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant"}

START, END = "<|start|>", "<|end|>\n"
#: Openings of control strings: those of this format, and those that chat tokenizers know.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>)")
TURN = re.compile(r"<\|start\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into each control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields in nested objects and lists; list places don't count."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{path}.{k}"} | field_paths(v, f"{path}.{k}")}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return set()


def fingerprint(paths: set[str]) -> str:
    return md5("\n".join(sorted(paths)).encode()).hexdigest()


def _used_paths() -> set[str]:
    """The field paths that layouts use."""
    found = {".system"}
    for layout in LAYOUTS.values():
        if isinstance(layout, dict):
            found |= {f".{f}" for fields in layout.values() for f in fields}
        else:
            turns, role, text = layout
            found |= {f".{turns}", f".{turns}[].{role}", f".{turns}[].{text}"}
    return found


def layout_of(paths: set[str]) -> str | None:
    """The layout of records with these field paths: one whose list of turns is there, else the one with most fields there.

    Fields may be absent, but a system text alone is no chat.
    """
    best, most = None, (0, 0)
    for name, layout in LAYOUTS.items():
        if isinstance(layout, tuple):
            if f".{layout[0]}" in paths:
                return name
            continue
        there = [role for role, fields in layout.items() for f in fields if f".{f}" in paths]
        spoken = sum(role != "system" for role in there)
        if spoken and (spoken, len(there)) > most:
            best, most = name, (spoken, len(there))
    return best


def _text(value: object) -> str:
    """A plain value as text: null is empty, and half a surrogate pair, which no text can hold, becomes U+FFFD."""
    if isinstance(value, (dict, list)):
        raise ValueError("a role or text is not a plain value")
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def turns_of(record: dict, layout: str) -> list[tuple[str, str]]:
    """(role, text) of each turn; absent and null roles and texts are empty.

    A system text beside the turns comes first.  Raises ValueError if turns or texts have another form.
    """
    where = LAYOUTS[layout]
    system = [("system", _text(record["system"]))] if "system" in record and "system" not in where else []
    if isinstance(where, dict):
        return system + [(role, "\n\n".join(filter(None, (_text(record.get(f)) for f in fields)))) for role, fields in where.items()]
    turns, role, text = where
    found = record[turns] or []
    if not isinstance(found, list) or not all(isinstance(t, dict) for t in found):
        raise ValueError("turns are not a list of objects")
    names = [_text(t.get(role)) for t in found]
    return system + [(ROLES.get(name, name), _text(t.get(text))) for name, t in zip(names, found, strict=True)]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted chat, and the spans (in code points) of assistant texts, which training should learn."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head = f"{START}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat."""
    return [(json.loads(f'"{unescape(role)}"'), unescape(text)) for role, text in TURN.findall(formatted)]


def format_chats(records: DataFrame) -> DataFrame:
    """conv_id, layout, formatted and loss (array of start, end) for each of ``records`` (conv_id, record).

    A record that is null, isn't JSON, nests too deeply or has an unknown layout gives nulls, as does one whose texts aren't plain values.  conv_id may repeat or be null.
    Other columns are ignored.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used, known = _used_paths(), {}
        for batch in batches:
            rows = []
            for conv_id, text in zip(batch["conv_id"], batch["record"], strict=True):
                layout, formatted = None, (None, None)
                try:
                    record = json.loads(text or "null")
                    paths = field_paths(record) & used
                    if (key := fingerprint(paths)) not in known:
                        known[key] = layout_of(paths)
                    if known[key]:
                        formatted = format_turns(turns_of(record, known[key]))
                        layout = known[key]
                except (ValueError, RecursionError):
                    pass
                rows.append((conv_id, layout, *formatted))
            yield pd.DataFrame(rows, columns=["conv_id", "layout", "formatted", "loss"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInPandas(
        convert, f"conv_id {kind}, layout string, formatted string, loss array<struct<start:int,end:int>>")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What training would read from formatted chats, as counts and digests, to compare with their source.

    turns_sha256 covers role, line break, text and line break of every turn; loss_sha256 all text under the
    loss mask.  Null chats have no turns.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, formatted, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"], strict=True):
                formatted = formatted or ""
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in (loss if loss is not None else []))
                rows.append((conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), sha256(learned.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "loss").mapInPandas(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
