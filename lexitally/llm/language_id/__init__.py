"""Language identification using subword unigram models, marginalized over all segmentations."""

from lexitally.llm.language_id.model import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
)

__all__ = ["UNDETERMINED", "LanguageModel", "fit_language_model"]
