"""DataFrame transforms: cleaning, marts, history, analytics, data checks and upserts."""
