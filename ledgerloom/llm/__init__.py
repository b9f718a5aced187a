"""Text preprocessing for language-model training: filtering, deduplication, mixing, formatting and packing.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, each operator

* returns one row per input row, including duplicates, and no rows for empty input;
* treats null text as empty and never truncates long text;
* preserves all other columns, except that an output column overwrites an input column of the same name;
* sorts rows with a null ``doc_id`` after all ids below 2**62, ordered by text hash.
"""
