"""Jobs that prepare text corpora for language-model training.

Nothing else in chalkline imports this subpackage; it can be removed on its own.
"""
