"""Jobs that validate records, group them into mini-batches and publish them."""
