"""Text corpus preprocessing for language model training.

Operators that compare documents require a document ID; see ``documents.deduplicate_by_id`` for how
missing and duplicate IDs are handled. The rest of the project does not depend on this package.
"""
