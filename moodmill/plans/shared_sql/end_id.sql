(SELECT token_id FROM vocab_pieces WHERE piece = '</s>')
