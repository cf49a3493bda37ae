"""Parse the subset of CSS that controls text visibility and line breaking."""

import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import count

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

# CSS specificity by selector prefix. Tag selectors rank lowest and inline styles highest.
_SPECIFICITY = {".": 1, "#": 2}
_INLINE_SPECIFICITY = 3


class StyleSheet:
    """Rules with a single tag, class or id selector from a page's ``style`` elements. Conditional rules are ignored."""

    def __init__(self):
        self._rules: dict[str, list[tuple]] = defaultdict(list)
        self._order = count()

    def add(self, css: str) -> None:
        """Parse the content of a ``style`` element and add its rules."""
        depth, selectors = 0, []
        for text, brace in re.findall(r"([^{}]*+)([{}]|\Z)", _COMMENT.sub("", css)):
            if brace == "{" and not depth:
                selectors = [
                    selector.strip() for selector in text.rpartition(";")[2].split(",")
                ]
            elif brace == "}" and depth == 1:
                for selector in filter(_SIMPLE_SELECTOR.fullmatch, selectors):
                    specificity = _SPECIFICITY.get(selector[0], 0)
                    if declarations := self._declarations(text, specificity):
                        self._rules[
                            selector if specificity else selector.lower()
                        ] += declarations
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's declared (not inherited) ``display``, ``visibility`` and ``white-space`` values."""
        declarations = (
            self._declarations(attributes["style"], _INLINE_SPECIFICITY)
            if "style" in attributes
            else []
        )
        if self._rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            for selector in (tag, *classes, f"#{attributes.get('id', '')}"):
                declarations += self._rules.get(selector, ())
        return {name: value for *_, name, value in sorted(declarations)}

    def _declarations(self, text: str, specificity: int) -> list[tuple]:
        """Parse declarations into (important, specificity, order, name, value) tuples. Higher precedence sorts last."""
        matches = _DECLARATION.findall(text.lower())
        return [
            (bool(important), specificity, next(self._order), name, value)
            for name, value, important in matches
        ]
