"""DataFrame-to-DataFrame steps; each is a pure function usable in batch and streaming."""
