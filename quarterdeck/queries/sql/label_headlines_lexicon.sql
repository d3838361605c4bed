SELECT headlines.*, sentiment FROM headlines JOIN lexicon_labels USING (headline_id)
