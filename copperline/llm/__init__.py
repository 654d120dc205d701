"""Operators that prepare text for training language models: language
identification, near-duplicates, decontamination, personal data, toxicity,
scoring, tokenising and web archives. Each module holds one operator;
:mod:`copperline.llm.queries` applies them to the archive's text tables."""
