"""Regular expressions shared by the markup and text jobs (Java regex syntax).

They are our own tolerant replacements for a strict XML parser and an NLP
tokenizer: they run inside Spark's regex functions, so every step stays in
whole-stage code generation with no Python in the hot path.
"""

# Script and style elements and comments, removed before paragraphs are cut.
NON_CONTENT = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->"

# The first one-line, upper-case DOCTYPE declaration.
DOCTYPE = r"<!DOCTYPE [^\r\n]*?>"

# An opening paragraph tag: <p> or <p followed by white space and attributes.
P_OPEN = r"<p(?:\s[^>]*)?>"

# What ends a paragraph besides the next opening tag: </p> or a closing container tag.
P_END = r"</(?:p|div|article|section|li|td|body|html)\s*>"

# An inline element with its content: a non-self-closing opening tag up to the
# nearest closing tag of the same name.
ELEMENT = r"(?s)<([A-Za-z][\w:.-]*)(?:\s[^>]*)?(?<!/)>.*?</\1\s*>"

# Any tag left over.
TAG = r"<[^>]*>"

# White space that separates sentences and is trimmed from their ends.
SPACE = r"[ \t\r\n]"

# A sentence boundary: the white-space run after '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?])[ \t\r\n]+"

# Word tokens, first match wins: letter/digit runs joined by '-', ':' or '.';
# an apostrophe clitic; a hashtag; any other single non-space character.
# The quantifiers never give back what they took, so a chain of any length needs no deep recursion.
WORD_TOKEN = r"[\p{L}\p{Nd}]++(?:[-:.][\p{L}\p{Nd}]++)*+|'[A-Za-z]+|#[A-Za-z0-9_]+|[^ \t\r\n]"

# Characters deleted by the corpus-statistics normaliser (kept: ASCII letters, space, '.', '-').
NOT_STAT_CHAR = r"[^a-zA-Z .-]"

# Characters deleted from training sentences (kept: ASCII letters, space, '-').
NOT_SENTENCE_CHAR = r"[^a-zA-Z -]"

# Control characters that mark a body as binary (tab, LF and CR are allowed).
BINARY_CHAR = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"
