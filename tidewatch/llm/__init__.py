"""Text corpus preprocessing for language model training.

Cleaning: :mod:`.toxicity`, :mod:`.near_dedup`, :mod:`.suffix_dedup`, :mod:`.unit_dedup`,
:mod:`.periodic_runs` and :mod:`.decontamination`. Analysis and search: :mod:`.fingerprints`,
:mod:`.token_counts` and :mod:`.lexical_search`. Output: :mod:`.chat`, :mod:`.packing`,
:mod:`.level_packing` and :mod:`.token_files`. :mod:`.queries` runs them on a directory of tables.
Nothing else in the library depends on this subpackage.
"""
