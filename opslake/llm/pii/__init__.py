"""Detects and redacts PII using only SQL expressions, with no shuffle or Python workers.

Strict patterns match unambiguous spans. Loose patterns generate additional, overlapping
candidates, which boosted trees classify by their format and context.
"""

from opslake.llm.pii.detector import PiiModel, fit_pii_model, personal_spans, redact
from opslake.llm.pii.examples import synthetic_examples

__all__ = [
    "PiiModel",
    "fit_pii_model",
    "personal_spans",
    "redact",
    "synthetic_examples",
]
