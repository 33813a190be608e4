"""Business constants of the chatbot analytics jobs.

These values define what the jobs compute; they are kept in one place so a
deployment can read them, and so tests and documentation agree with the code.
"""

from __future__ import annotations

# Log types written by the virtual agent, as they appear in labels.type.
DIALOGFLOW_REQUEST = "dialogflow_request"
DIALOGFLOW_RESPONSE = "dialogflow_response"
CONVERSATION_REQUEST = "conversation_request"
CONVERSATION_RESPONSE = "conversation_response"
FULFILLMENT_ERROR = "dialogflow_fulfillment_error_response"

# Channel (origin) labels: web chat and business messaging.
ORIGIN_WEB = "SITE"
ORIGIN_BUSINESS_MESSAGES = "BM"

# Intent that hands the customer to a human agent.
ESCALATION_INTENT = "customer.support"
# Intent whose agent response carries the customer's rating.
FEEDBACK_INTENT = "User Feedback"
# Marker that names a fallback intent (must not be the first character).
FALLBACK_MARKER = "Fallback"
# Greeting text and welcome event that do not count as customer turns.
GREETING_TEXT = "hi"
WELCOME_EVENT = "WELCOME"
# Marker inside log_type that names a request.
REQUEST_MARKER = "request"

# Text-format agent response markers.
INTENT_MARKER = 'intent_name: "'
SPEECH_MARKER = 'speech: "'
SCORE_MARKER = "score: "
FEEDBACK_MARKER = "user feedback "

# Shopper id prefix length ("extShopperId=") dropped from the webhook userId.
SHOPPER_PREFIX_LEN = 13
# Sentinel values used instead of nulls in the output tables.
UNDEFINED_SHOPPER = "undefined"
NO_CSAT = -1

SINK_FILE_PATTERN = r"^dialogflow_agent/[^/]+/[^/]+/[^/]+/[^/]+\.json\z"

# Accepted timestamp shape: YYYY-MM-DDTHH:MM:SS, optional 1-9 fraction digits, Z.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

# Inactivity gap that ends a session, and lateness allowed after it (seconds).
SESSION_GAP_SECONDS = 900
ALLOWED_LATENESS_SECONDS = 300
# Seconds that a sender's clock may run ahead of the topic's before a stream no longer trusts it.
CLOCK_AHEAD_SECONDS = 300

# Export bucket prefixes and batch-file names.
RECORD_EXPORT_PREFIX = "analytic_records/"
TRANSCRIPT_EXPORT_PREFIX = "conversation_records/"
RECORD_FILE_PREFIX = "analytic_record_"
TRANSCRIPT_FILE_PREFIX = "conversation_record_"
RECORD_BATCH_PREFIX = "analytics_batch_"
TRANSCRIPT_BATCH_PREFIX = "conversations_batch_"


# Default bucket width for splitting one session's rows across tasks: the
# first 13 characters of a timestamp, i.e. its UTC hour.
ORDER_BUCKET_CHARS = 13

# Source name given to topic messages where a sink file name would stand.
TOPIC_SOURCE = "topic"
# Session id of heartbeat messages: a scheduler publishes one every few
# minutes so that event time keeps advancing on a quiet stream and idle
# sessions still close.  Heartbeat sessions never reach the outputs.
HEARTBEAT_SESSION = "__heartbeat__"
