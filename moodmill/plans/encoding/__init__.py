"""Jobs that encode sentences as token ids and report tokenization statistics."""
