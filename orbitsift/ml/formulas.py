"""R-style model formulas: ``label ~ feature + feature``."""

import re
from collections.abc import Collection
from typing import NamedTuple

_NAME_PATTERN = r"[^\s~+]+"
_FORMULA_PATTERN = re.compile(
    rf"\s*({_NAME_PATTERN})?\s*~\s*({_NAME_PATTERN}(?:\s*\+\s*{_NAME_PATTERN})*)\s*"
)


class Formula(NamedTuple):
    """A model's label column and ordered feature columns."""

    label: str | None
    features: tuple[str, ...]

    @classmethod
    def parse(cls, text: str, columns: Collection[str]) -> "Formula":
        """Parse a formula, resolving its terms against ``columns`` case-insensitively.

        The label is optional and features are deduplicated. Unknown terms raise ``ValueError``.
        """
        match = _FORMULA_PATTERN.fullmatch(text)
        if not match:
            raise ValueError(
                f"{text!r} is not of the form 'label ~ feature + feature'."
            )
        column_lookup = {name.lower(): name for name in columns}
        if unknown := [
            term
            for term in re.findall(_NAME_PATTERN, text)
            if term.lower() not in column_lookup
        ]:
            raise ValueError(
                f"{text!r} names unknown columns {unknown}; known are {list(column_lookup)}."
            )
        features = [
            column_lookup[term.lower()] for term in re.findall(_NAME_PATTERN, match[2])
        ]
        return cls(
            match[1] and column_lookup[match[1].lower()], tuple(dict.fromkeys(features))
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.label, *self.features) if self.label else self.features
