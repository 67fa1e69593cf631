"""Query arguments assumed by the reference SQL definitions and the sample tables."""

from tests.support.rows import utc

POSTS_HOLDOUT_START = utc("2025-01-15")
_AS_OF = {"as_of": utc("2025-04-01")}
_CHANNEL = {"channel_name": "vexumbra_pharma"}
