"""Labels, markers and small patterns of the two consumer-log formats (Java regex syntax).  ``WS`` is the set of characters Python's
``str.isspace`` accepts, so trimming and optional white space behave the same
for tabs, carriage returns and the Unicode spaces.
"""

# White space as understood by str.isspace(): with the (?U) flag \s is the
# Unicode White_Space property, which leaves out only the separators
# \x1c-\x1f.  (A class listing every character is about twice as slow.)
WS = r"[\s\x1c-\x1f]"

# The same characters as a plain string, for trimming with btrim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Labels of a topic delivery line's fields, which stand side by side between bars.
TOPIC_DELIVERY_LABELS = ("Topic:", "Consumer:", "Sent to:", "Created:", "Sent:")

# Literals every matching line contains (the queue ones in lower case); a
# cheap pre-filter before the regex.  None of their letters has a non-ASCII
# case variant, so lower-casing cannot hide a match.
TOPIC_DELIVERY_MARKER = "Created:"
QUEUE_DELIVERY_MARKER = "lag:"
ANNOUNCEMENT_MARKER = "concurrency range:"

# What the parsers of queue lines cut at, in any case: the label of a subject
# (which has at least one character), a lag, a worker class and its range.
SUBJECT_LABEL = r"(?i)subject:(?=[^|])"
LAG = rf"(?iU)lag:{WS}*([0-9]+)ms"
STARTED_CLASS = rf"(?iU)starting{WS}+(high|low)consumers"
RANGE = rf"(?iU)concurrency range:{WS}*([0-9-]+)"

# Error rules: the topic analysis counts lines containing ERROR (case-sensitive),
# the queue analysis lines containing "error" in any case.
TOPIC_ERROR_TOKEN = "ERROR"
QUEUE_ERROR_TOKEN = "error"

# Start of a topic consumer:
#   Started Consumer <consumer> | Topic: <topic> | Batch: <n> | Wait: <ms>ms
# Groups: 1 consumer, 2 topic, 3 batch size.
CONSUMER_START_MARKER = "Started Consumer"
CONSUMER_START = rf"(?U){CONSUMER_START_MARKER}([^|]*)\|{WS}*Topic:([^|]*)\|{WS}*Batch:{WS}*([0-9]+){WS}*\|{WS}*Wait:"

# A request that the provider answered with a failure:  Failed: <rcpt> | Status: <status>
HTTP_FAILURE_MARKER = "Failed:"
HTTP_FAILURE = rf"(?U){HTTP_FAILURE_MARKER}[^|]*\|{WS}*Status:{WS}*([0-9]+)"

# A request without an answer.
NETWORK_FAILURE = "Error sending to"
