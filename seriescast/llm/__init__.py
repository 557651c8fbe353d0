"""Turn raw pages and documents into training data for language models.

Operators read ``doc_id`` (an integer) and ``text`` unless documented otherwise. Null text is
treated as empty, each text is processed in full, and empty input produces empty output. Added
columns overwrite input columns with the same names; other columns do not affect the result.
"""
