"""Compile a chat template: fold constants, then convert each AST node into a Python closure.

Templates ship with models and are untrusted. They can't evaluate source code or access attributes: a
template can only read its input data, through the allowlisted operations below. Step counts and value
sizes are limited in proportion to the input size, so a template can't hang an executor or exhaust its memory.
"""

import operator
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, is_dataclass
from typing import NamedTuple, NoReturn

from curbflow.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Emit,
    Expression,
    For,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    parse,
)

# Each render gets a budget of BASE_BUDGET plus BUDGET_PER_INPUT per input character and item. Creating or
# emitting a character costs 1, and each loop iteration costs LOOP_COST.
BASE_BUDGET = 1_000_000
BUDGET_PER_INPUT = 100
LOOP_COST = 20

_EVALUATION_ERRORS = (TypeError, ValueError, ArithmeticError, RecursionError)

Scope = dict[str, object]
Operations = Mapping[str, Callable]


def _to_text(value: object) -> str:
    if isinstance(value, list | dict):
        raise TemplateError("only texts and numbers can be printed")
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Look up a key or index, returning ``None`` if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    is_index = isinstance(container, list | str) and isinstance(key, int)
    return (
        container[key] if is_index and -len(container) <= key < len(container) else None
    )


def _numeric_only(
    operation: Callable[[int, int], int],
) -> Callable[[object, object], int]:
    """Restrict an operator to 64-bit integers, since Python would also allow string repetition and formatting."""

    def apply_checked(left: object, right: object) -> int:
        if not all(
            isinstance(operand, int) and abs(operand) < 2**63
            for operand in (left, right)
        ):
            raise TemplateError("arithmetic needs 64-bit integers")
        return operation(left, right)

    return apply_checked


def _flat_list(*items: object) -> list:
    """Build a flat list. Nested lists could double each step within budget and take exponential time to compare."""
    if any(isinstance(item, list) for item in items):
        raise TemplateError("lists can't be nested")
    return list(items)


def _raise_template_error(message: object) -> NoReturn:
    raise TemplateError(_to_text(message))


SANDBOX_OPERATIONS: Operations = {
    "+": operator.add,
    "-": _numeric_only(operator.sub),
    "*": _numeric_only(operator.mul),
    "//": _numeric_only(operator.floordiv),
    "%": _numeric_only(operator.mod),
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "list": _flat_list,
    "item": _get_item,
    "slice": lambda items, start, stop: (
        items[start:stop] if isinstance(items, list | str) else None
    ),
    "filter default": lambda value, fallback="": fallback if value is None else value,
    "filter length": len,
    "filter lower": str.lower,
    "filter upper": str.upper,
    "filter title": str.title,
    "filter trim": str.strip,
    "filter string": _to_text,
    "test defined": lambda value: value is not None,
    "test none": lambda value: value is None,
    "test string": lambda value: isinstance(value, str),
    "function raise_exception": _raise_template_error,
}


@dataclass(frozen=True)
class _ConstantFolder:
    """Evaluates expressions that depend only on ``constants``, drops dead branches and merges adjacent text."""

    constants: Scope
    operations: Operations

    def block(self, block: Block) -> Block:
        folded = []
        for statement in (
            part for statement in block for part in self.statement(statement)
        ):
            match folded[-1:], statement:
                case _, Emit(Constant("")):
                    pass
                case [Emit(Constant(str(previous_text)))], Emit(Constant(str(text))):
                    folded[-1] = Emit(Constant(previous_text + text))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def statement(self, node: Statement) -> Iterator[Statement]:
        match node:
            case Assign(name) | For(name) if name in self.constants:
                raise TemplateError(f"{name} is a constant")
            case Emit(value):
                yield from self.printed(self.expression(value))
            case Assign(name, value):
                yield Assign(name, self.expression(value))
            case For(name, items, body):
                yield For(name, self.expression(items), self.block(body))
            case Generation(body):
                yield Generation(self.block(body))
            case If(test, if_true, if_false):
                test = self.expression(test)
                if_true = self.block(if_true)
                if_false = self.block(if_false)
                yield from (
                    (if_true if test.value else if_false)
                    if isinstance(test, Constant)
                    else [If(test, if_true, if_false)]
                )

    def printed(self, value: Expression) -> Iterator[Emit]:
        """Emit each operand of a concatenation separately, so constant operands can merge with adjacent text."""
        if isinstance(value, Apply) and value.operation == "~":
            yield from (
                emit for operand in value.arguments for emit in self.printed(operand)
            )
        else:
            yield Emit(
                self.expression(Apply("filter string", (value,)))
                if isinstance(value, Constant)
                else value
            )

    def expression(self, node: Expression | None) -> Expression | None:
        match node:
            case Name(name) if name in self.constants:
                return Constant(self.constants[name])
            case Conditional(test, if_true, if_false):
                test, if_true, if_false = map(
                    self.expression, (test, if_true, if_false)
                )
                return (
                    ((if_true if test.value else if_false) or test)
                    if isinstance(test, Constant)
                    else Conditional(test, if_true, if_false)
                )
            case Apply(operation) if operation not in self.operations:
                raise TemplateError(f"unknown {operation}")
            case Apply(operation, arguments):
                arguments = tuple(map(self.expression, arguments))
                if all(isinstance(argument, Constant) for argument in arguments):
                    # Leave failing expressions unfolded so they raise only if reached at render time.
                    with suppress(*_EVALUATION_ERRORS):
                        return Constant(
                            self.operations[operation](
                                *(argument.value for argument in arguments)
                            )
                        )
                return Apply(operation, arguments)
        return node


class RenderResult(NamedTuple):
    """The rendered text and the half-open code point ranges emitted by generation blocks."""

    text: str
    generated: list[tuple[int, int]]


class ListSlice(list):
    """A contiguous slice, starting at offset ``skipped``, of a list with ``total`` items."""

    def __init__(self, items: list, skipped: int, total: int):
        super().__init__(items)
        self.skipped, self.total = skipped, total


@dataclass(slots=True)
class _Output:
    budget: int
    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def spend(self, cost: int) -> None:
        self.budget -= cost
        if self.budget < 0:
            raise TemplateError(
                "the template does far more work than its input calls for"
            )


_Closure = Callable[[Scope, _Output], object]


def _compile(node: Block | Statement | Expression, operations: Operations) -> _Closure:
    """Return a closure that evaluates an expression or executes a statement or block."""

    def compile_nodes(*nodes) -> list[_Closure | None]:
        return [
            None if child is None else _compile(child, operations) for child in nodes
        ]

    match node:
        case Constant(value):
            return lambda scope, output: value
        case Name(name):
            return lambda scope, output: scope.get(name)
        case Apply(operation, arguments):
            return _compile_apply(operations[operation], compile_nodes(*arguments))
        case Conditional(test, if_true, if_false) | If(test, if_true, if_false):
            return _compile_conditional(*compile_nodes(test, if_true, if_false))
        case Emit(value):
            return _compile_emit(*compile_nodes(value))
        case Assign(name, value):
            (evaluate,) = compile_nodes(value)
            return lambda scope, output: scope.update({name: evaluate(scope, output)})
        case For(name, items, body):
            return _compile_for(name, *compile_nodes(items, body))
        case Generation(body):
            return _compile_generation(*compile_nodes(body))
    return _compile_sequence(compile_nodes(*node))


def _compile_apply(operation: Callable, arguments: list[_Closure]) -> _Closure:
    def apply(scope: Scope, output: _Output) -> object:
        value = operation(*[argument(scope, output) for argument in arguments])
        output.spend(len(value) if isinstance(value, str | list) else 1)
        return value

    return apply


def _compile_conditional(
    test: _Closure, if_true: _Closure | None, if_false: _Closure | None
) -> _Closure:
    def run_conditional(scope: Scope, output: _Output) -> object:
        branch = if_true if (value := test(scope, output)) else if_false
        return branch(scope, output) if branch else value

    return run_conditional


def _compile_emit(value: _Closure) -> _Closure:
    def emit(scope: Scope, output: _Output) -> None:
        text = _to_text(value(scope, output))
        output.spend(len(text))
        output.parts.append(text)
        output.length += len(text)

    return emit


def _compile_for(name: str, source: _Closure, body: _Closure) -> _Closure:
    def run_loop(scope: Scope, output: _Output) -> None:
        items = source(scope, output) or []
        output.spend(LOOP_COST * len(items))
        offset, total = (
            (items.skipped, items.total)
            if isinstance(items, ListSlice)
            else (0, len(items))
        )
        for index, item in enumerate(items, offset + 1):
            loop_context = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == total,
            }
            body({**scope, name: item, "loop": loop_context}, output)

    return run_loop


def _compile_generation(body: _Closure) -> _Closure:
    def record_span(scope: Scope, output: _Output) -> None:
        start = output.length
        num_prior_spans = len(output.generated)
        body(scope, output)
        output.generated[num_prior_spans:] = [(start, output.length)]

    return record_span


def _compile_sequence(steps: list[_Closure]) -> _Closure:
    def run(scope: Scope, output: _Output) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else run


def _input_size(value: object) -> int:
    if isinstance(value, list | dict):
        return 1 + sum(
            map(_input_size, value.values() if isinstance(value, dict) else value)
        )
    return 1 + len(value) if isinstance(value, str) else 1


def _count_references(node: object, name: str) -> int:
    if is_dataclass(node):
        return (getattr(node, "name", None) == name) + _count_references(
            tuple(vars(node).values()), name
        )
    return (
        sum(_count_references(child, name) for child in node)
        if isinstance(node, tuple)
        else 0
    )


class Template:
    """A compiled template. ``constants`` are folded at compile time, and custom ``filters`` must be pure functions.

    Undefined names and keys evaluate to ``None``, which renders as an empty string. Assignments in a loop
    body are scoped to that iteration.
    """

    def __init__(
        self,
        source: str,
        constants: Scope | None = None,
        filters: Operations | None = None,
    ):
        operations = {
            **SANDBOX_OPERATIONS,
            **{
                f"filter {name}": function for name, function in (filters or {}).items()
            },
        }
        self.tree = _ConstantFolder(constants or {}, operations).block(parse(source))
        self._steps = [_compile(statement, operations) for statement in self.tree]

    def loop_over(self, name: str) -> int | None:
        """Return the index of the top-level loop over ``name`` if it is the variable's only use, else ``None``.

        Loop iterations are independent, so such a list can be rendered one :class:`ListSlice` at a time.
        """
        loop_indices = (
            index
            for index, node in enumerate(self.tree)
            if isinstance(node, For) and node.items == Name(name)
        )
        return (
            next(loop_indices, None)
            if _count_references(self.tree, name) == 1
            else None
        )

    def render(self, **variables: object) -> RenderResult:
        """Render the template with strings, numbers, lists and dicts. Any failure raises :class:`TemplateError`.

        For a :class:`ListSlice`, only the first slice emits the output before the loop, and only the last
        slice emits the output after it.
        """
        budget = BASE_BUDGET + BUDGET_PER_INPUT * _input_size(variables)
        emitted_steps = range(len(self._steps))
        for name, value in variables.items():
            if isinstance(value, ListSlice):
                if (loop_index := self.loop_over(name)) is None:
                    raise TemplateError(f"the template needs all of {name} at once")
                is_last = value.skipped + len(value) == value.total
                emitted_steps = range(
                    loop_index if value.skipped else 0,
                    len(self._steps) if is_last else loop_index + 1,
                )

        output = _Output(budget)
        discarded = _Output(budget)
        try:
            for index, step in enumerate(self._steps):
                step(variables, output if index in emitted_steps else discarded)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        return RenderResult("".join(output.parts), output.generated)
