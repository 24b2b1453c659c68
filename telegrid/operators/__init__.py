"""DataFrame -> DataFrame building blocks: decode, align, fill, text, points, audits, estimates."""
