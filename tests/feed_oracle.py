"""A plain-Python statement of which feed lines are posts, for checking the Spark parser.

A line is a post when, after optional JSON whitespace, it starts with one complete
JSON object. Field names may be unquoted identifiers, strings may be single-quoted,
and anything after the object is ignored. Values must be JSON values (bare words
are refused). ``id`` and ``text`` are the last top-level fields of those names;
an object or array there rejects the line. Strings may not hold raw control
characters. Integers keep their digits; booleans read ``true``/``false``.
"""

from __future__ import annotations

_WS = " \t\n\r"
_IDENT_START = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ_$")
_IDENT = _IDENT_START | set("0123456789")
_ESCAPES = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class Reject(Exception):
    pass


class _Reader:
    def __init__(self, s: str):
        self.s = s
        self.i = 0

    def peek(self) -> str:
        return self.s[self.i] if self.i < len(self.s) else ""

    def skip_ws(self) -> None:
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def expect(self, ch: str) -> None:
        if self.peek() != ch:
            raise Reject(f"expected {ch!r} at {self.i}")
        self.i += 1

    def string(self) -> str:
        quote = self.peek()
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Reject("unterminated string")
            c = self.s[self.i]
            self.i += 1
            if c == quote:
                # Join \uXXXX surrogate pairs into one character.
                return "".join(out).encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
            if ord(c) < 0x20:
                raise Reject("control character in string")
            if c == "\\":
                if self.i >= len(self.s):
                    raise Reject("bad escape")
                e = self.s[self.i]
                self.i += 1
                if e == "u":
                    code = self.s[self.i : self.i + 4]
                    if len(code) < 4:
                        raise Reject("bad unicode escape")
                    self.i += 4
                    cp = int(code, 16)
                    out.append(chr(cp))
                elif e in _ESCAPES:
                    out.append(_ESCAPES[e])
                else:
                    raise Reject("bad escape")
            else:
                out.append(c)

    def name(self) -> str:
        c = self.peek()
        if c in "\"'":
            return self.string()
        if c not in _IDENT_START:
            raise Reject("bad field name")
        start = self.i
        while self.peek() in _IDENT and self.peek():
            self.i += 1
        return self.s[start : self.i]

    def number(self) -> str:
        start = self.i
        if self.peek() == "-":
            self.i += 1
        if not self.peek().isdigit():
            raise Reject("bad number")
        if self.peek() == "0" and self.s[self.i + 1 : self.i + 2].isdigit():
            raise Reject("leading zero")
        while self.peek().isdigit():
            self.i += 1
        is_int = True
        if self.peek() == ".":
            is_int = False
            self.i += 1
            while self.peek().isdigit():
                self.i += 1
        if self.peek() in ("e", "E"):
            is_int = False
            self.i += 1
            if self.peek() in "+-":
                self.i += 1
            while self.peek().isdigit():
                self.i += 1
        text = self.s[start : self.i]
        return text if is_int else repr(float(text))

    def value(self):
        """Returns (kind, text) with kind in string, number, bool, null, object, array; an object has its fields for text."""
        self.skip_ws()
        c = self.peek()
        if c == "{":
            return "object", self.obj()
        if c == "[":
            self.i += 1
            self.skip_ws()
            if self.peek() == "]":
                self.i += 1
                return "array", None
            while True:
                self.value()
                self.skip_ws()
                if self.peek() == ",":
                    self.i += 1
                    continue
                self.expect("]")
                return "array", None
        if c in "\"'":
            return "string", self.string()
        if c == "-" or c.isdigit():
            return "number", self.number()
        for word, kind, text in (("true", "bool", "true"), ("false", "bool", "false"), ("null", "null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return kind, text
        raise Reject("bad value")

    def obj(self) -> dict:
        self.expect("{")
        fields = {}
        self.skip_ws()
        if self.peek() == "}":
            self.i += 1
            return fields
        while True:
            self.skip_ws()
            key = self.name()
            self.skip_ws()
            self.expect(":")
            fields[key] = self.value()
            self.skip_ws()
            if self.peek() == ",":
                self.i += 1
                continue
            self.expect("}")
            return fields


def parse_line(line: str):
    """(id, text) for a post, or None for a rejected line."""
    r = _Reader(line)
    r.skip_ws()
    if r.peek() != "{":
        return None
    try:
        fields = r.obj()
    except Reject:
        return None
    out = []
    for key in ("id", "text"):
        kind, text = fields.get(key, ("null", None))
        if kind in ("object", "array"):
            return None
        out.append(text)
    return tuple(out)
