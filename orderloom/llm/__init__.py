"""Text corpus preprocessing for language-model training.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- when text is decoded, invalid UTF-8 bytes are treated as U+FFFD;
- rows with a null id are excluded from reports and pass through filters unchanged;
- extra columns are ignored by reports and preserved by filters, regardless of their names;
- an empty input table produces an empty result.

The rest of the library does not depend on this package.
"""
