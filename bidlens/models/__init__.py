"""Price and status models: feature encoding, distributed training, scoring and storage."""
