"""Compile a chat template into nested closures, after constant folding.

Templates are sandboxed: no Python source is generated, ``a.b`` only indexes dictionaries and lists, and the only
callables are the functions listed here and the supplied filters. ``messages`` must be used exactly once, as the
iterable of a top-level loop, and assignments in a loop are scoped to one iteration. Any contiguous range of turns
can therefore be rendered independently.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from dealflow.llm.template_syntax import Node, TemplateError, parse_template

Functions = Mapping[str, Callable[..., object]]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the ``(start, end)`` span of each ``generation`` block."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


_Closure = Callable[[dict[str, object], RenderBuffer], object]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    is_valid_index = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if is_valid_index else None


_FUNCTIONS: Functions = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *items: list(items),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": str.lower,
    "|upper": str.upper,
    "|trim": str.strip,
    "|replace": str.replace,
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
}


class CompiledTemplate:
    """A renderable template with its ``constants`` folded in and custom ``filters`` registered."""

    def __init__(
        self, source: str, constants: Mapping[str, object], filters: Functions
    ) -> None:
        functions = {
            **_FUNCTIONS,
            **{f"|{name}": function for name, function in filters.items()},
        }
        parsed = parse_template(source)
        _validate_names(parsed, constants, functions)
        self.tree = _fold_constants(parsed, constants, functions)

        statements = self.tree.children
        messages = Node("name", "messages")
        loop_indices = [
            i
            for i, node in enumerate(statements)
            if node.kind == "for" and node.children[0] == messages
        ]
        if len(loop_indices) != 1 or list(_walk(self.tree)).count(messages) != 1:
            raise TemplateError(
                "messages must be used exactly once, in a for loop at the top level"
            )
        prefix = statements[: loop_indices[0]]
        loop = statements[loop_indices[0]]
        suffix = statements[loop_indices[0] + 1 :]
        self._opening, self._closing = (
            _compile(Node("block", None, part), functions) for part in (prefix, suffix)
        )
        self._variable = loop.value
        self._turn = _compile(loop.children[1], functions)

    def render(
        self, messages: Sequence[dict], n_before: int = 0, n_after: int = 0
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render a slice of a conversation and return its text and generation spans.

        ``n_before`` and ``n_after`` are the numbers of messages that precede and follow the slice.
        """
        scope, output = {}, RenderBuffer()
        try:
            self._opening(scope, RenderBuffer() if n_before else output)
            _render_loop(
                self._turn, self._variable, messages, scope, output, n_before, n_after
            )
            if not n_after:
                self._closing(scope, output)
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"the template can't be rendered: {error}") from error
        return "".join(output.pieces), output.generated


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _validate_names(
    tree: Node, constants: Mapping[str, object], functions: Functions
) -> None:
    reserved = {"messages", "loop", *constants}
    assigned = {node.value for node in _walk(tree) if node.kind in ("for", "set")}
    if conflicts := assigned & reserved:
        raise TemplateError(f"can't assign to {', '.join(sorted(conflicts))}")
    for node in _walk(tree):
        if node.kind == "name" and node.value not in assigned | reserved:
            raise TemplateError(f"unknown name {node.value}")
        if node.kind == "apply" and node.value not in functions:
            raise TemplateError(f"unknown filter {node.value[1:]}")
        if node.kind == "generation" and any(
            inner.kind == "generation" for inner in _walk(node.children[0])
        ):
            raise TemplateError("generation tags can't be nested")


def _fold_constants(
    node: Node, constants: Mapping[str, object], functions: Functions
) -> Node:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent text nodes."""
    children = tuple(
        _fold_constants(child, constants, functions) for child in node.children
    )
    match node.kind, children:
        case "name", () if node.value in constants:
            return Node("constant", constants[node.value])
        case "apply", _ if all(child.kind == "constant" for child in children):
            try:
                return Node(
                    "constant",
                    functions[node.value](*(child.value for child in children)),
                )
            except (TypeError, ArithmeticError):
                # Defer the error to render time, since the expression may be in a branch that is never taken.
                return node._replace(children=children)
        case "if", (Node("constant", condition), then_branch, else_branch):
            return then_branch if condition else else_branch
        case "logic", (Node("constant", condition) as left, right):
            return left if bool(condition) == (node.value == "or") else right
        case "print", (Node("constant", value),):
            return Node("text", _to_text(value))
        case "block", _:
            statements = []
            for child in children:
                for statement in child.children if child.kind == "block" else (child,):
                    can_merge = (
                        statement.kind == "text"
                        and statements
                        and statements[-1].kind == "text"
                    )
                    statements.append(
                        Node("text", statements.pop().value + statement.value)
                        if can_merge
                        else statement
                    )
            return Node("block", None, tuple(statements))
    return node._replace(children=children)


def _compile(node: Node, functions: Functions) -> _Closure:
    """Compile a node into a ``(scope, output)`` closure that evaluates an expression or executes a statement."""
    value = node.value
    child_fns = [_compile(child, functions) for child in node.children]

    def write(scope: dict, output: RenderBuffer) -> None:
        text = _to_text(child_fns[0](scope, output)) if child_fns else value
        output.pieces.append(text)
        output.length += len(text)

    def render_block(scope: dict, output: RenderBuffer) -> None:
        for statement in child_fns:
            statement(scope, output)

    def render_generation(scope: dict, output: RenderBuffer) -> None:
        start = output.length
        child_fns[0](scope, output)
        output.generated.append((start, output.length))

    def eval_bool_op(scope: dict, output: RenderBuffer) -> object:
        left = child_fns[0](scope, output)
        return left if bool(left) == (value == "or") else child_fns[1](scope, output)

    closures: dict[str, _Closure] = {
        "constant": lambda scope, output: value,
        "name": lambda scope, output: scope.get(value),
        "apply": lambda scope, output: functions[value](
            *[child_fn(scope, output) for child_fn in child_fns]
        ),
        "logic": eval_bool_op,
        "if": lambda scope, output: child_fns[1 if child_fns[0](scope, output) else 2](
            scope, output
        ),
        "text": write,
        "print": write,
        "block": render_block,
        "set": lambda scope, output: scope.update({value: child_fns[0](scope, output)}),
        "for": lambda scope, output: _render_loop(
            child_fns[1], value, child_fns[0](scope, output), scope, output
        ),
        "generation": render_generation,
    }
    return closures[node.kind]


def _render_loop(
    body: _Closure,
    variable: str,
    items: Sequence,
    scope: dict,
    output: RenderBuffer,
    n_before: int = 0,
    n_after: int = 0,
) -> None:
    length = n_before + len(items) + n_after
    for index, item in enumerate(items, n_before):
        loop = {
            "index0": index,
            "index": index + 1,
            "first": index == 0,
            "last": index + 1 == length,
            "length": length,
        }
        body({**scope, variable: item, "loop": loop}, output)
