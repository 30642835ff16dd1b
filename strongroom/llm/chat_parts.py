"""Typed content parts of a turn, and the visitor that flattens them into a single string."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from strongroom.llm.chat_template import PLACEHOLDER_START, ChatTemplate

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


@dataclass(frozen=True)
class TokenRates:
    """Settings for computing how many tokens a model's encoders produce per attachment."""

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    unsized_image_tokens: int = 256
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int
    height: int

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


def typed_part(fields: dict | None) -> Text | Image | Audio | Document:
    """Parse a part. Unknown types become ``Document`` if they have a URI, otherwise ``Text``.

    Missing, negative or out-of-range sizes are set to 0, meaning unknown.
    """
    fields = fields or {}
    kind, uri = fields.get("type"), fields.get("uri")

    def get_size(name: str) -> float:
        return value if 0 < (value := fields.get(name) or 0) < 2**31 else 0

    if kind == "image":
        return Image(uri, get_size("width"), get_size("height"))
    if kind == "audio":
        return Audio(uri, get_size("seconds"))
    if kind == "document" or kind != "text" and uri is not None:
        return Document(uri, get_size("pages"))
    return Text(fields.get("text") or "")


class Flattener:
    """Visitor that concatenates consecutive turns. Offsets are code points in the full ``text``."""

    def __init__(self, template: ChatTemplate, rates: TokenRates):
        self.template, self.rates = template, rates
        self.n_turns = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self._written = [template.begin]
        self._length = len(template.begin)
        self._unwritten: list[str] = []
        self._numbers: Counter[str] = Counter()

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable, is_learnt: bool) -> None:
        prefix, suffix = self.template.frame(role)
        self._write(prefix)
        start = self._length
        for part in parts:
            part.accept(self)
        self._write(suffix)
        if is_learnt:
            self.loss_spans.append({"start": start, "stop": self._length - len(suffix)})
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span them.
        self._unwritten.append(part.text)

    def visit_image(self, part: Image) -> None:
        patch_cols = math.ceil(part.width / self.rates.patch_pixels)
        patch_rows = math.ceil(part.height / self.rates.patch_pixels)
        n_patches = min(patch_cols * patch_rows, self.rates.max_image_tokens)
        self._attach("image", part.uri, n_patches or self.rates.unsized_image_tokens)

    def visit_audio(self, part: Audio) -> None:
        n_frames = math.ceil(part.seconds * self.rates.audio_tokens_per_second)
        self._attach("audio", part.uri, n_frames or 1)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, (part.pages or 1) * self.rates.tokens_per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._numbers[kind] += 1
        self._write(placeholder := f"{PLACEHOLDER_START}{kind}_{self._numbers[kind]}|>")
        start = self._length - len(placeholder)
        self.attachments.append(
            {
                "placeholder": placeholder,
                "start": start,
                "type": kind,
                "uri": uri,
                "n_tokens": n_tokens,
            }
        )

    def _write(self, control: str) -> None:
        chunk = self.template.escape("".join(self._unwritten)) + control
        self._unwritten.clear()
        self._written.append(chunk)
        self._length += len(chunk)
