"""Parse the CSS rules in a page's embedded style sheets that affect text extraction.

Compound selectors (tag name, classes and id) are matched exactly. Other rules depend on DOM
structure, media queries or user interaction, so they are applied conservatively to preserve text:
they never hide an element, but may unhide any element matching their rightmost compound selector.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# CSS property values that hide an element.
HIDDEN_STYLES = {"display": ("none",), "visibility": ("collapse", "hidden")}

_PROPERTY = re.compile("display|text-align|visibility|white-space")
_DECLARATION = re.compile(
    rf"(?:^|;)\s*+({_PROPERTY.pattern})\s*:\s*([a-z-]+)\s*+(!\s*important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_BRACE = re.compile(r"([{}])")
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+]")
_COMBINATOR = re.compile(r"[\s>+~]")
_COMPOUND = re.compile(r"(?:\*|[\w-]++)?(?:[.#][\w-]++)*+")
_NAME = re.compile(r"[.#]?[\w-]+")


def affects_text(sheet: str) -> bool:
    """Return whether a style sheet mentions any property that affects text extraction."""
    return bool(_PROPERTY.search(sheet.lower()))


def _parse_declarations(style: str) -> list[tuple[str, str, str]]:
    """Return the property, keyword and any ``!important`` flag of each text-related declaration."""
    return _DECLARATION.findall(style.lower())


class _Rule(NamedTuple):
    """A CSS rule that sorts by cascade precedence. An empty keyword restores the default."""

    is_important: bool
    specificity: tuple[int, ...]
    number: int
    names: frozenset[str]
    property: str
    keyword: str


class StyleSheet:
    """CSS rules indexed by their rarest simple selector to limit the candidates per element."""

    def __init__(self, sheets: Iterable[str]):
        rules = list(_parse_rules(sheets))
        name_counts = Counter(name for rule in rules for name in rule.names)
        self._filed: dict[str, dict[tuple, _Rule]] = defaultdict(dict)
        for rule in sorted(rules):
            rarest_name = min(rule.names, key=name_counts.get, default="*")
            self._filed[rarest_name][rule.names, rule.property] = rule

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return each property's cascaded value from the style sheets and inline ``style``."""
        if not self._filed and "style" not in attributes:
            return {}
        classes = attributes.get("class", "").split()
        names = {
            "*",
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in classes),
        }
        candidates = (
            rule for name in names for rule in self._filed.get(name, {}).values()
        )
        matching_rules = sorted(rule for rule in candidates if rule.names <= names)
        declarations = [
            (rule.property, rule.keyword, rule.is_important) for rule in matching_rules
        ]
        declarations += _parse_declarations(attributes.get("style", ""))
        return {
            name: keyword
            for name, keyword, _ in sorted(declarations, key=lambda d: bool(d[2]))
        }


def _parse_rules(sheets: Iterable[str]) -> Iterator[_Rule]:
    rule_blocks = (block for sheet in sheets for block in _iter_rule_blocks(sheet))
    for source_order, (selectors, body, is_nested) in enumerate(rule_blocks):
        declarations = {
            (name, bool(flag)): keyword
            for name, keyword, flag in _parse_declarations(body)
        }
        if not declarations:
            continue
        for selector in filter(
            None, map(str.strip, _ARGUMENTS.sub(":", selectors).split(","))
        ):
            subject = _COMPOUND.match(_COMBINATOR.split(selector)[-1])[0]
            names = frozenset(
                n if n[0] in ".#" else n.lower() for n in _NAME.findall(subject)
            )
            precedence = _specificity(selector), source_order
            for (name, is_important), keyword in declarations.items():
                if subject == selector and not is_nested:
                    yield _Rule(is_important, *precedence, names, name, keyword)
                elif name in HIDDEN_STYLES and keyword not in HIDDEN_STYLES[name]:
                    yield _Rule(is_important, *precedence, names, name, "")


def _specificity(selector: str) -> tuple[int, int, int]:
    n_ids, n_classes = selector.count("#"), selector.count(".")
    return (
        n_ids,
        n_classes + selector.count(":"),
        len(_NAME.findall(selector)) - n_ids - n_classes,
    )


def _iter_rule_blocks(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, body, is_nested)`` for each rule in a style sheet."""
    tokens = _BRACE.split(_COMMENT_OR_STRING.sub("", sheet))
    preludes = []
    for text, brace in zip(tokens[::2], [*tokens[1::2], "}"], strict=True):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes and not (prelude := preludes.pop()).startswith("@"):
            yield prelude, text, bool(preludes)
