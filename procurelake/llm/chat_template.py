"""A small template language for conversations, compiled to Python closures.

A template is text with three kinds of tags::

    {{ m.role | trim }}                                    an expression
    {% for m in messages %} ... {% endfor %}               once per message
    {% if m.role == "user" %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}               text the model learns to write

Expressions know texts and whole numbers in quotes or digits, ``true``, ``false``, names, the
fields of names (``m.text``, ``loop.index``, ``loop.first``, ``loop.last``), ``==``, ``!=``,
``in``, ``not``, ``and``, ``or``, ``+`` for joining texts, brackets and filters. Nothing else
can be reached: a name is looked up in the values given to the template and a field in a
mapping, never in a Python object.

:func:`compile_template` parses the text into a tree of :class:`Node`, evaluates what is
constant, and turns each node into one closure that yields ``(text, is_generated)`` pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Piece = tuple[str, bool]
Filter = Callable[[str], str]

_TAG = re.compile(r"\{\{(?P<value>.*?)\}\}|\{%(?P<block>.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[0-9]+|[A-Za-z_][A-Za-z_0-9]*|==|!=|[.|+()])""")
_ESCAPES = {"n": "\n", "t": "\t"}
_WORDS = {"and", "or", "not", "in"}

FILTERS: dict[str, Filter] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template's text is not valid, or it asks for a value that is not there."""


@dataclass(frozen=True)
class Node:
    """One node of the syntax tree: its kind, its own value and the nodes below it."""

    kind: str
    value: Any = None
    below: tuple[Node, ...] = ()


# --- expressions --------------------------------------------------------------------------


class _Expression:
    """Reads one expression; each method reads what binds at least as tightly as its name."""

    def __init__(self, text: str) -> None:
        self.text, self.tokens, at = text.strip(), [], 0
        while at < len(self.text):
            found = _TOKEN.match(self.text, at)
            if not found:
                raise TemplateError(f"cannot read {self.text[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()
        self.tokens.reverse()

    def taken(self, *wanted: str) -> str | None:
        return self.tokens.pop() if self.tokens and self.tokens[-1] in wanted else None

    def whole(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[-1]!r} in {self.text!r}")
        return node

    def chain(self, part: Callable[[], Node], *signs: str) -> Node:
        node = part()
        while sign := self.taken(*signs):
            node = Node(sign, None, (node, part()))
        return node

    def either(self) -> Node:
        return self.chain(self.both, "or")

    def both(self) -> Node:
        return self.chain(self.negated, "and")

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.taken("not") else self.compared()

    def compared(self) -> Node:
        return self.chain(self.joined, "==", "!=", "in")

    def joined(self) -> Node:
        return self.chain(self.filtered, "+")

    def filtered(self) -> Node:
        node = self.single()
        while self.taken("|"):
            node = Node("filter", self.name(), (node,))
        return node

    def name(self) -> str:
        if not self.tokens or not self.tokens[-1].isidentifier() or self.tokens[-1] in _WORDS:
            raise TemplateError(f"a name is missing in {self.text!r}")
        return self.tokens.pop()

    def single(self) -> Node:
        if self.taken("("):
            node = self.either()
            if not self.taken(")"):
                raise TemplateError(f"a bracket stays open in {self.text!r}")
            return node
        token = self.tokens[-1] if self.tokens else ""
        if token[:1] in ("'", '"') or token.isdigit() or token in ("true", "false"):
            self.tokens.pop()
            if token in ("true", "false"):
                return Node("constant", token == "true")
            if token.isdigit():
                return Node("constant", int(token))
            return Node("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL))
        node = Node("name", self.name())
        while self.taken("."):
            node = Node("field", self.name(), (node,))
        return node


# --- blocks -------------------------------------------------------------------------------


def parse_template(source: str) -> Node:
    """The syntax tree of a template."""
    # What is open: its kind, its tag's text, the branches finished so far, and its nodes.
    open_blocks: list[tuple[str, str, list[Node], list[Node]]] = [("template", "", [], [])]

    def finished() -> Node:
        return Node("sequence", None, tuple(open_blocks[-1][3]))

    def branch() -> None:
        kind, condition, branches, nodes = open_blocks[-1]
        branches += [_Expression(condition).whole(), finished()] if condition else [finished()]
        nodes.clear()

    at = 0
    for tag in _TAG.finditer(source):
        nodes = open_blocks[-1][3]
        nodes.append(Node("constant", source[at : tag.start()]))
        at = tag.end()
        if tag["value"] is not None:
            nodes.append(_Expression(tag["value"]).whole())
            continue
        word, _, rest = tag["block"].strip().partition(" ")
        kind, condition = open_blocks[-1][:2]
        if word in ("for", "generation", "if") and bool(rest.strip()) == (word != "generation"):
            open_blocks.append((word, rest.strip(), [], []))
        elif word in ("elif", "else") and kind == "if" and condition and bool(rest.strip()) == (word == "elif"):
            branch()
            open_blocks[-1] = ("if", rest.strip(), open_blocks[-1][2], [])
        elif word == f"end{kind}" and not rest.strip():
            if kind == "if":
                branch()
                node = Node("if", None, tuple(open_blocks[-1][2]))
            elif kind == "for":
                names = re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", condition, re.DOTALL)
                if not names:
                    raise TemplateError(f"cannot read 'for {condition}'")
                node = Node("for", names[1], (_Expression(names[2]).whole(), finished()))
            else:
                node = Node("generation", None, (finished(),))
            open_blocks.pop()
            open_blocks[-1][3].append(node)
        else:
            raise TemplateError(f"unexpected tag {tag[0]!r}")
    open_blocks[-1][3].append(Node("constant", source[at:]))
    if len(open_blocks) > 1:
        raise TemplateError(f"'{open_blocks[-1][0]}' is not closed")
    return finished()


# --- constants ----------------------------------------------------------------------------


def as_text(value: Any) -> str:
    """What an expression's value prints: nothing for a missing text, else the text itself."""
    return "" if value is None else str(value)


def fold_constants(node: Node, filters: Mapping[str, Filter]) -> Node:
    """The same template with constant expressions evaluated, dead branches dropped and
    neighbouring texts joined."""
    below = tuple(fold_constants(x, filters) for x in node.below)
    is_constant = [x.kind == "constant" for x in below]
    if node.kind == "if":
        kept: list[Node] = []
        for condition, body in zip(below[::2], below[1::2]):
            if condition.kind != "constant":
                kept += [condition, body]
            elif condition.value:
                return Node("if", None, (*kept, body)) if kept else body
        last = below[len(below) - len(below) % 2 :]
        if kept:
            return Node("if", None, (*kept, *last))
        return last[0] if last else Node("constant", "")
    if node.kind == "sequence":
        nodes: list[Node] = []
        for x in (y for part in below for y in (part.below if part.kind == "sequence" else (part,))):
            if x.kind == "constant" and nodes and nodes[-1].kind == "constant":
                nodes[-1] = Node("constant", as_text(nodes[-1].value) + as_text(x.value))
            elif x.kind != "constant" or as_text(x.value):
                nodes.append(x)
        return nodes[0] if len(nodes) == 1 else Node("sequence", None, tuple(nodes))
    folded = Node(node.kind, node.value, below)
    if below and all(is_constant) and node.kind not in ("for", "generation", "field"):
        return Node("constant", _value(folded, filters)({}))
    return folded


# --- closures -----------------------------------------------------------------------------


def _value(node: Node, filters: Mapping[str, Filter]) -> Callable[[Mapping[str, Any]], Any]:
    """A closure that computes an expression from the template's values."""
    if node.kind == "constant":
        return lambda names, value=node.value: value
    if node.kind == "name":

        def look_up(names: Mapping[str, Any], name: str = node.value) -> Any:
            if name not in names:
                raise TemplateError(f"the template has no value {name!r}")
            return names[name]

        return look_up
    below = [_value(x, filters) for x in node.below]
    first = below[0]
    if node.kind == "field":

        def field(names: Mapping[str, Any], name: str = node.value) -> Any:
            owner = first(names)
            if not isinstance(owner, Mapping) or name not in owner:
                raise TemplateError(f"there is no field {name!r}")
            return owner[name]

        return field
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"there is no filter {node.value!r}")
        change = filters[node.value]
        return lambda names: change(as_text(first(names)))
    if node.kind == "not":
        return lambda names: not first(names)
    second = below[1]
    return {
        "and": lambda names: first(names) and second(names),
        "or": lambda names: first(names) or second(names),
        "==": lambda names: first(names) == second(names),
        "!=": lambda names: first(names) != second(names),
        "in": lambda names: as_text(first(names)) in as_text(second(names)),
        "+": lambda names: as_text(first(names)) + as_text(second(names)),
    }[node.kind]


def _with_loop(items: Iterable[Any]) -> Iterator[tuple[Any, dict[str, Any]]]:
    """Each item with its place; only the next item is read ahead."""
    waiting, index = iter(items), 0
    missing = object()
    item = next(waiting, missing)
    while item is not missing:
        following = next(waiting, missing)
        index += 1
        yield item, {"index": index, "first": index == 1, "last": following is missing}
        item = following


def _writer(node: Node, filters: Mapping[str, Filter], generated: bool = False):
    """A closure that yields the pieces a block writes."""
    if node.kind == "sequence":
        parts = [_writer(x, filters, generated) for x in node.below]

        def write_all(names: Mapping[str, Any]) -> Iterator[Piece]:
            for part in parts:
                yield from part(names)

        return write_all
    if node.kind == "generation":
        return _writer(node.below[0], filters, True)
    if node.kind == "for":
        items, body = _value(node.below[0], filters), _writer(node.below[1], filters, generated)

        def write_each(names: Mapping[str, Any]) -> Iterator[Piece]:
            for item, loop in _with_loop(items(names)):
                yield from body({**names, node.value: item, "loop": loop})

        return write_each
    if node.kind == "if":
        tests = [_value(x, filters) for x in node.below[: len(node.below) // 2 * 2 : 2]]
        bodies = [_writer(x, filters, generated) for x in node.below[1::2]]
        if len(node.below) % 2:
            tests.append(lambda names: True)
            bodies.append(_writer(node.below[-1], filters, generated))

        def write_first(names: Mapping[str, Any]) -> Iterator[Piece]:
            for test, body in zip(tests, bodies, strict=True):
                if test(names):
                    yield from body(names)
                    return

        return write_first
    compute = _value(node, filters)

    def write_value(names: Mapping[str, Any]) -> Iterator[Piece]:
        yield as_text(compute(names)), generated

    return write_value


def compile_template(source: str, filters: Mapping[str, Filter] | None = None) -> Callable[..., Iterator[Piece]]:
    """Compile ``source`` into a function of the template's named values.

    It yields the text in pieces, each with whether it stands in a generation block. Items of a
    loop are read one at a time, so a loop over an iterator never holds them all; an iterator
    can be looped over once. ``filters`` adds to or replaces :data:`FILTERS`.
    """
    known = {**FILTERS, **(filters or {})}
    write = _writer(fold_constants(parse_template(source), known), known)
    return lambda **names: write(names)
