"""Values of the ``status`` column, which records the outcome of a call or message."""

OK = "ok"
ERROR = "error"

# TIMEOUT: the call timed out. SKIPPED: no call was made because the prompt was missing.
# ROUND_LIMIT: the model was still requesting tool calls when the round limit was reached.
TIMEOUT = "timeout"
SKIPPED = "skipped"
ROUND_LIMIT = "round_limit"

# PASSTHROUGH: the message is out of scope for the agent and is forwarded unchanged.
# DECLINED: the message is intended for another agent.
PASSTHROUGH = "passthrough"
DECLINED = "declined"
