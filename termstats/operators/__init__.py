"""DataFrame-to-DataFrame steps: counts, rankings, watch-list matching, archive upkeep,
summaries, sketches and phrase mining. Each chains with ``DataFrame.transform``."""
