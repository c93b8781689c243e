-- uses: _model_words
SELECT event_id, coalesce(array_to_string(words, ' '), '') AS clean_text, len(words)::INT AS word_count
FROM _articles JOIN _model_words ON item = event_id
