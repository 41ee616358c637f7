"""Tokenizer, parser and AST for chat templates, a small Jinja-style language.

Text is emitted verbatim, ``{{ expression }}`` emits a value, and ``{# ... #}`` is a comment. Statements use
``{% ... %}``: ``if``, ``elif``, ``else``, ``for x in``, ``set x =`` and ``generation``, which marks the text a
model is trained to generate. A ``-`` just inside a tag delimiter strips the whitespace on that side of the tag.

Expressions support literals, lists, names, ``.key``, ``[index]``, ``[start:stop]``, ``| filter(arguments)``,
``is test``, ``* // %``, ``+ - ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if test else b``.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple, NoReturn


class TemplateError(ValueError):
    """Raised when a template fails to compile or to render a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A call to an operator, filter or test, identified by its sandbox operation name."""

    operation: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional. A ``None`` branch evaluates to the value of ``test``."""

    test: "Expression"
    yes: "Expression | None"
    no: "Expression | None"


Expression = Constant | Name | Apply | Conditional


@dataclass(frozen=True)
class Emit:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    yes: "Block"
    no: "Block"


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Statement = Emit | Assign | If | For | Generation
Block = tuple[Statement, ...]

_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_BINARY_BY_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("*", "//", "%"),
)

_TAG_START = re.compile(r"(\{[{%#])(-?)")
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_TAG_TOKEN_PATTERN = re.compile(
    r"""\s*(?:
        (?P<close>-[%}]\}\s*|[%}]\})
      | (?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")
      | (?P<number>[0-9]{1,18})
      | (?P<symbol>not\s+in\b|[=!<>]=|//|[-+*%~|.,:=<>()\[\]])
      | (?P<name>[A-Za-z_]\w*))""",
    re.VERBOSE | re.DOTALL,
)


class _Token(NamedTuple):
    kind: str
    text: str
    position: int


def parse(source: str) -> Block:
    try:
        return _Parser(source).block()
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None


def _tokenize(source: str) -> list[_Token]:
    tokens, position = [], 0
    while tag := _TAG_START.search(source, position):
        text = source[position : tag.start()]
        tokens.append(_Token("text", text.rstrip() if tag[2] else text, position))
        if tag[1] == "{#":
            match = _COMMENT_END.search(source, tag.end())
        else:
            tokens.append(_Token("open", tag[1], tag.start()))
            match = tag
            while tokens[-1].kind != "close" and (
                match := _TAG_TOKEN_PATTERN.match(source, match.end())
            ):
                kind = match.lastgroup
                text = (
                    match[kind] if kind == "string" else " ".join(match[kind].split())
                )
                tokens.append(
                    _Token(
                        kind, text[-2:] if kind == "close" else text, match.start(kind)
                    )
                )
        if not match:
            _raise_syntax_error(
                source, tag.start(), "a tag is unclosed or holds an unknown character"
            )
        position = match.end()
    return [
        *tokens,
        _Token("text", source[position:], position),
        _Token("end", "", len(source)),
    ]


def _raise_syntax_error(source: str, position: int, message: str) -> NoReturn:
    line = source.count("\n", 0, position) + 1
    raise TemplateError(f"line {line}: {message}")


class _Parser:
    """A recursive descent parser with one method per grammar rule."""

    def __init__(self, source: str):
        self.source = source
        self.tokens = _tokenize(source)
        self.place = 0

    def block(self, *end_keywords: str) -> Block:
        """Parse statements until a tag starts with one of ``end_keywords``, or to the end if none are given."""
        statements = []
        while self.ahead.kind != "end":
            if self.ahead.kind == "text":
                statements.append(Emit(Constant(self.take().text)))
            elif self.accept("{{"):
                statements.append(Emit(self.expression_before("}}")))
            else:
                self.expect("{%")
                if self.ahead.text in end_keywords:
                    return tuple(statements)
                statements.append(self.statement())
        if end_keywords:
            self.expect(end_keywords[-1])
        return tuple(statements)

    def statement(self) -> Statement:
        match self.expect("if", "for", "set", "generation"):
            case "if":
                return self.branches()
            case "for":
                name = self.name_before("in")
                return For(name, self.expression_before("%}"), self.body("endfor"))
            case "set":
                return Assign(self.name_before("="), self.expression_before("%}"))
        self.expect("%}")
        return Generation(self.body("endgeneration"))

    def branches(self) -> If:
        test = self.expression_before("%}")
        if_true = self.block("elif", "else", "endif")
        if (keyword := self.take().text) == "elif":
            return If(test, if_true, (self.branches(),))
        self.expect("%}")
        return If(test, if_true, self.body("endif") if keyword == "else" else ())

    def body(self, end_keyword: str) -> Block:
        statements = self.block(end_keyword)
        self.name_before("%}")
        return statements

    def expression(self) -> Expression:
        value = self.disjunction()
        if not self.accept("if"):
            return value
        return Conditional(
            self.disjunction(),
            value,
            self.expression() if self.accept("else") else Constant(None),
        )

    def disjunction(self) -> Expression:
        left = self.conjunction()
        return (
            Conditional(left, None, self.disjunction()) if self.accept("or") else left
        )

    def conjunction(self) -> Expression:
        left = self.negation()
        return (
            Conditional(left, self.conjunction(), None) if self.accept("and") else left
        )

    def negation(self) -> Expression:
        return Apply("not", (self.negation(),)) if self.accept("not") else self.binary()

    def binary(self, precedence: int = 0) -> Expression:
        if precedence == len(_BINARY_BY_PRECEDENCE):
            return (
                Apply("-", (Constant(0), self.binary(precedence)))
                if self.accept("-")
                else self.postfix()
            )
        value = self.binary(precedence + 1)
        while operator := self.accept(*_BINARY_BY_PRECEDENCE[precedence]):
            value = Apply(operator, (value, self.binary(precedence + 1)))
        return value

    def postfix(self) -> Expression:
        value = self.atom()
        while operator := self.accept(".", "[", "|", "is"):
            if operator == ".":
                value = Apply("item", (value, Constant(self.name())))
            elif operator == "[":
                value = self.subscript(value)
            elif operator == "|":
                value = Apply(
                    f"filter {self.name()}",
                    (value, *(self.items(")") if self.accept("(") else ())),
                )
            elif self.accept("not"):
                value = Apply("not", (Apply(f"test {self.name()}", (value,)),))
            else:
                value = Apply(f"test {self.name()}", (value,))
        return value

    def subscript(self, value: Expression) -> Expression:
        start = Constant(None) if self.ahead.text == ":" else self.expression()
        if self.expect("]", ":") == "]":
            return Apply("item", (value, start))
        return Apply(
            "slice",
            (
                value,
                start,
                Constant(None) if self.accept("]") else self.expression_before("]"),
            ),
        )

    def atom(self) -> Expression:
        if self.ahead.kind == "string":
            escaped_text = self.take().text[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    escaped_text,
                )
            )
        if self.ahead.kind == "number":
            return Constant(int(self.take().text))
        if self.accept("("):
            return self.expression_before(")")
        if self.accept("["):
            return Apply("list", self.items("]"))
        if (name := self.name()).lower() in _LITERALS:
            return Constant(_LITERALS[name.lower()])
        return (
            Apply(f"function {name}", self.items(")"))
            if self.accept("(")
            else Name(name)
        )

    def items(self, terminator: str) -> tuple[Expression, ...]:
        expressions = []
        while not self.accept(terminator):
            expressions.append(self.expression())
            if self.ahead.text != terminator:
                self.expect(",")
        return tuple(expressions)

    def expression_before(self, terminator: str) -> Expression:
        value = self.expression()
        self.expect(terminator)
        return value

    def name_before(self, terminator: str) -> str:
        name = self.name()
        self.expect(terminator)
        return name

    def name(self) -> str:
        return self.take().text if self.ahead.kind == "name" else self.expect("a name")

    @property
    def ahead(self) -> _Token:
        return self.tokens[self.place]

    def take(self) -> _Token:
        self.place += 1
        return self.tokens[self.place - 1]

    def accept(self, *texts: str) -> str | None:
        return self.take().text if self.ahead.text in texts else None

    def expect(self, *texts: str) -> str:
        return self.accept(*texts) or _raise_syntax_error(
            self.source, self.ahead.position, f"expected {' or '.join(texts)}"
        )
