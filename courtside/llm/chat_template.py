"""A small sandboxed template language for conversations, compiled to Python closures.

    {{ expression }}                        writes a value
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for x in list %} {% endfor %}        with loop.index0, loop.first and loop.last
    {% generation %} {% endgeneration %}    marks what the model is to learn
    {# comment #}

Expressions have strings, integers, true, false, none, names, ``a.b`` and ``a['b']`` on
mappings, ``==  !=  in  not  and  or  +``, and the filters trim, upper, lower, length and
escape.  A template reaches only the values it is given: no Python attribute, call or
import exists in the language, and loops end with their lists.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

Scope = dict[str, Any]
#: Rendered text and whether it lies inside a generation block; None follows every pass of an outer loop.
Piece = tuple[str, bool] | None

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}|\{#.*?#\}", re.S)
_TOKEN = re.compile(r"\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(?P<int>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<op>==|!=|[()\[\].|+]))")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}
_WORDS = {"and", "or", "not", "in"}


class TemplateError(ValueError):
    """The template is not part of the language."""


# A syntax tree is made of tuples: the kind of node, then its parts.
class _Expression:
    """Recursive descent from loosest to tightest binding."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()
        self.tokens.append(("end", ""))
        self.source = source

    def parse(self) -> tuple:
        node = self.either()
        self.need("")
        return node

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[0]
        if kind != "string" and value in values:
            return self.tokens.pop(0)[1] if kind != "end" else ""
        return None

    def need(self, value: str) -> None:
        if self.take(value) is None:
            raise TemplateError(f"expected {value or 'the end'!r} at {self.tokens[0][1]!r} in {self.source!r}")

    def chain(self, below: Callable[[], tuple], *operators: str) -> tuple:
        node = below()
        while operator := self.take(*operators):
            node = (operator, node, below())
        return node

    def either(self) -> tuple:
        return self.chain(self.both, "or")

    def both(self) -> tuple:
        return self.chain(self.negated, "and")

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        return self.chain(self.added, "==", "!=", "in")

    def added(self) -> tuple:
        return self.chain(self.filtered, "+")

    def name(self) -> str:
        kind, value = self.tokens.pop(0)
        if kind != "name":
            raise TemplateError(f"expected a name at {value!r} in {self.source!r}")
        return value

    def filtered(self) -> tuple:
        node = self.value()
        while operator := self.take(".", "[", "|"):
            if operator == "|":
                node = ("filter", self.name(), node)
            elif operator == ".":
                node = ("item", node, ("const", self.name()))
            else:
                node = ("item", node, self.either())
                self.need("]")
        return node

    def value(self) -> tuple:
        if self.take("("):
            node = self.either()
            self.need(")")
            return node
        kind, value = self.tokens.pop(0)
        if kind == "string":
            return "const", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.S)
        if kind == "int":
            return "const", int(value)
        if kind == "name" and value not in _WORDS:
            return ("const", _CONSTANTS[value]) if value in _CONSTANTS else ("name", value)
        raise TemplateError(f"expected a value at {value!r} in {self.source!r}")


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    parts, at = [], 0
    for tag in _TAG.finditer(source):
        parts += [("text", source[at:tag.start()])]
        if tag[1] is not None:
            parts.append(("write", tag[1]))
        elif tag[2] is not None:
            parts.append(("tag", tag[2].strip()))
        at = tag.end()
    parts.append(("text", source[at:]))

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while parts:
            kind, value = parts.pop(0)
            word, _, rest = value.partition(" ")
            if kind == "text":
                nodes.append(("text", value))
            elif kind == "write":
                nodes.append(("write", _Expression(value).parse()))
            elif word in ends:
                return ("block", *nodes), value
            elif word == "if":
                nodes.append(branches(rest))
            elif word == "for" and (match := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
                nodes.append(("for", match[1], _Expression(match[2]).parse(), block("endfor")[0]))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {value!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return ("block", *nodes), ""

    def branches(condition: str) -> tuple:
        body, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return "if", _Expression(condition).parse(), body, branches(end[4:])
        other = block("endif")[0] if end == "else" else ("block",)
        return "if", _Expression(condition).parse(), body, other

    return block()[0]


def fold(node: tuple, filters: Mapping[str, Callable]) -> tuple:
    """Work out what does not depend on the conversation, and join neighbouring texts."""
    kind, *rest = node
    if kind in ("const", "name", "text"):
        return node
    if kind == "filter" and rest[0] not in filters:
        raise TemplateError(f"unknown filter {rest[0]!r}")
    node = (kind, *[fold(x, filters) if isinstance(x, tuple) else x for x in rest])
    if kind == "write" and node[1][0] == "const":
        return "text", _text(node[1][1])
    if kind == "if" and node[1][0] == "const":
        return node[2] if node[1][1] else node[3]
    if kind == "block":
        joined: list[tuple] = []
        for child in [y for x in node[1:] for y in (x[1:] if x[0] == "block" else [x])]:
            if child[0] == "text" and joined and joined[-1][0] == "text":
                joined[-1] = "text", joined[-1][1] + child[1]
            elif child != ("text", ""):
                joined.append(child)
        return "block", *joined
    if kind not in ("write", "if", "for", "generation") and all(x[0] == "const" for x in node[1:] if isinstance(x, tuple)):
        return "const", _value(node, filters)({})
    return node


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _look_up(of: Any, key: Any) -> Any:
    if isinstance(of, Mapping):
        return of.get(key)
    if isinstance(of, (list, str)) and isinstance(key, int):
        return of[key] if key < len(of) else None
    return None


_OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in (b or ()),
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b), "item": _look_up}


def _value(node: tuple, filters: Mapping[str, Callable]) -> Callable[[Scope], Any]:
    """A closure that gives an expression's value."""
    kind, *rest = node
    if kind == "const":
        return lambda scope: rest[0]
    if kind == "name":
        return lambda scope: scope.get(rest[0])
    if kind == "filter":
        change, inner = filters[rest[0]], _value(rest[1], filters)
        return lambda scope: change(inner(scope))
    first, *others = (_value(x, filters) for x in rest)
    if kind == "not":
        return lambda scope: not first(scope)
    second = others[0]
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    operate = _OPERATORS[kind]
    return lambda scope: operate(first(scope), second(scope))


def _writer(node: tuple, filters: Mapping[str, Callable], learned: bool = False,
            outer: bool = True) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that gives a node's output piece by piece."""
    kind, *rest = node
    if kind == "text":
        piece = (rest[0], learned)
        return lambda scope: iter((piece,))
    if kind == "write":
        value = _value(rest[0], filters)
        return lambda scope: iter(((_text(value(scope)), learned),))
    if kind == "generation":
        return _writer(rest[0], filters, True, outer)
    if kind == "if":
        condition, body, other = _value(rest[0], filters), *(_writer(x, filters, learned, outer) for x in rest[1:])
        return lambda scope: (body if condition(scope) else other)(scope)
    if kind == "for":
        name, values, body = rest[0], _value(rest[1], filters), _writer(rest[2], filters, learned, False)

        def repeat(scope: Scope) -> Iterator[Piece]:
            rows = iter(values(scope) or ())
            end = object()
            row, index = next(rows, end), 0
            while row is not end:
                following = next(rows, end)
                loop = {"index0": index, "first": index == 0, "last": following is end}
                yield from body(scope | {name: row, "loop": loop})
                if outer:
                    yield None
                row, index = following, index + 1

        return repeat
    parts = [_writer(x, filters, learned, outer) for x in rest]

    def run(scope: Scope) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope)

    return run


def compile_template(source: str, escape: Callable[[str], str]) -> Callable[[Scope], Iterator[Piece]]:
    """Compile a template; ``escape`` is what its filter of that name does to a text.

    The result takes the values by name and yields the rendered pieces one at a time, so a
    list may be a generator and a long conversation is never held whole.
    """
    filters = {"trim": lambda x: _text(x).strip(), "upper": lambda x: _text(x).upper(), "lower": lambda x: _text(x).lower(),
               "length": lambda x: len(x or ()), "escape": lambda x: escape(_text(x))}
    return _writer(fold(parse(source), filters), filters)
