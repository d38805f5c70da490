"""DataFrame-to-DataFrame building blocks: headers, quality rules, matching and statistics."""
