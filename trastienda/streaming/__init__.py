"""Streaming jobs that update tables incrementally as files arrive.

Data can arrive arbitrarily late, so no job uses a watermark, which would drop late rows. Each
`start_*` function starts a job on an inbox folder. Each `stream_*` query replays a stored table
through a job against a temporary warehouse and returns the final state.
"""
