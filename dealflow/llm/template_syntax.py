"""Parser for chat templates, a small Jinja-like language modelled on the templates of published chat models.

``{{ value }}`` prints, ``{# ... #}`` is a comment, and ``{% ... %}`` holds ``if``/``elif``/``else``, ``for ... in``,
``set`` or ``generation``, which marks the text a model is trained to generate. A ``-`` inside a delimiter strips the
whitespace on that side. Expressions support literals, names, ``a.b``, ``a[b]``, ``a | filter(...)``, the operators
``% + - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``. No other calls are supported.
"""

import ast
import re
from collections import deque
from typing import NamedTuple

_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S")
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence. "not" binds between "and" and the comparisons.
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in", "not")
_PRECEDENCE_LEVELS = (("or",), ("and",), _COMPARISONS, ("+", "-"), ("~",), ("%",))


class TemplateError(ValueError):
    """Raised when a template is malformed or attempts a disallowed operation."""


class Node(NamedTuple):
    """A syntax tree node with a kind, an optional name or constant value, and child nodes."""

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


def parse_template(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _Parser(_tokens(source)).block(until=("",))


def _tokens(source: str) -> deque[str]:
    """Split a template into tokens. Plain text is emitted as a tag that prints a string literal."""
    tags, tokens = _TAG.findall(source), deque()
    for prev_tag, text, next_tag in zip(
        ["", *tags], _TAG.split(source), [*tags, ""], strict=True
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text[:40]!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if next_tag[2:3] == "-" else text
        if text:
            tokens += ["{{", repr(text), "}}"]
        if next_tag and not next_tag.startswith("{#"):
            tokens += [
                next_tag[:2],
                *_TOKEN.findall(next_tag[2:-2].removeprefix("-").removesuffix("-")),
                next_tag[-2:],
            ]
    # A tag with an empty name marks the end of input.
    return tokens + deque(["{%", ""])


class _Parser:
    """Recursive descent parser with one method per grammar rule."""

    def __init__(self, tokens: deque[str]) -> None:
        self._tokens = tokens

    def block(self, until: tuple[str, ...]) -> Node:
        """Parse statements up to a tag named in ``until``, without consuming the tag name."""
        statements = []
        while True:
            if self._accept("{{"):
                statements.append(Node("print", None, (self._expression(),)))
                self._expect("}}")
                continue
            self._expect("{%")
            if self._tokens[0] in until:
                return Node("block", None, tuple(statements))
            statements.append(self._statement())
            self._expect("%}")

    def _statement(self) -> Node:
        if self._accept("if"):
            return self._branches()
        if self._accept("generation"):
            return Node("generation", None, (self._body("endgeneration"),))
        if self._accept("for"):
            name = self._name()
            self._expect("in")
            return Node("for", name, (self._expression(), self._body("endfor")))
        if self._accept("set"):
            name = self._name()
            self._expect("=")
            return Node("set", name, (self._expression(),))
        raise self._unexpected("a statement")

    def _branches(self) -> Node:
        condition = self._expression()
        self._expect("%}")
        then_branch = self.block(until=("elif", "else", "endif"))
        if self._accept("elif"):
            return Node("if", None, (condition, then_branch, self._branches()))
        else_branch = (
            self._body("endif") if self._tokens.popleft() == "else" else Node("block")
        )
        return Node("if", None, (condition, then_branch, else_branch))

    def _body(self, end_tag: str) -> Node:
        self._expect("%}")
        body = self.block(until=(end_tag,))
        self._expect(end_tag)
        return body

    def _expression(self) -> Node:
        value = self._binary(0)
        if not self._accept("if"):
            return value
        condition = self._binary(0)
        self._expect("else")
        return Node("if", None, (condition, value, self._expression()))

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix(self._atom())
        if _PRECEDENCE_LEVELS[level] == _COMPARISONS and self._accept("not"):
            return Node("apply", "not", (self._binary(level),))
        left = self._binary(level + 1)
        while operator := self._accept(*_PRECEDENCE_LEVELS[level]):
            operator = f"not {self._expect('in')}" if operator == "not" else operator
            left = Node(
                "logic" if operator in ("and", "or") else "apply",
                operator,
                (left, self._binary(level + 1)),
            )
        return left

    def _postfix(self, value: Node) -> Node:
        while operator := self._accept(".", "[", "|"):
            if operator == "|":
                name = self._name()
                value = Node(
                    "apply",
                    f"|{name}",
                    (value, *(self._listed(")") if self._accept("(") else ())),
                )
            elif operator == ".":
                value = Node("apply", "[]", (value, Node("constant", self._name())))
            else:
                value = Node("apply", "[]", (value, self._expression()))
                self._expect("]")
        return value

    def _atom(self) -> Node:
        if self._accept("("):
            inner = self._expression()
            self._expect(")")
            return inner
        if self._accept("["):
            return Node("apply", "list", self._listed("]"))
        if self._tokens[0] in _LITERALS:
            return Node("constant", _LITERALS[self._tokens.popleft()])
        if self._tokens[0].isdecimal():
            return Node("constant", int(self._tokens.popleft()))
        if re.fullmatch(_STRING, self._tokens[0]):
            return Node("constant", ast.literal_eval(self._tokens.popleft()))
        return Node("name", self._name())

    def _listed(self, end_token: str) -> tuple[Node, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise self._unexpected("a name or value")
        return self._tokens.popleft()

    def _accept(self, *expected: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in expected else None

    def _expect(self, expected: str) -> str:
        if self._tokens[0] != expected:
            raise self._unexpected(repr(expected))
        return self._tokens.popleft()

    def _unexpected(self, expected: str) -> TemplateError:
        return TemplateError(
            f"expected {expected}, found {repr(self._tokens[0]) if self._tokens[0] else 'the end'}"
        )
