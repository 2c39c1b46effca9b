"""Operations of a training-data pipeline: language labels, secrets, near-duplicates, URL filters, toxicity, source
mixing, tokenizing, token files, chat formatting, shared conversation beginnings, vector search and hard negatives."""
