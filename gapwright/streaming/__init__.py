"""Structured Streaming jobs that update warehouse tables as files arrive.

Each job takes a stream and a warehouse and returns a writer with its sink and checkpoint
configured. Set a trigger and start it, or pass it to ``runner.run_available_now``.

Bars and changes may arrive years late and must still be processed, so no job uses a watermark.
Instead, every update is idempotent, which also makes it safe to replay a batch after a crash.
"""
