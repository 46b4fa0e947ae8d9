"""Structured Streaming jobs that update tables incrementally as trip files arrive.

Files can arrive nearly a year late and must still be counted, so a watermark cannot be used to close
windows or evict keys. State is therefore kept in partitioned tables instead of the state store, and
each micro-batch reads only the stored rows for the days or months it affects. Every table commits
its latest batch ID atomically with the data, which makes batch replays idempotent.
"""
