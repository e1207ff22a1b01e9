"""Multi-step jobs: table writes, the feed merge, the one-scan rollup, exports and the dashboard."""
