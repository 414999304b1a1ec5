WITH
-- uses parsed_feed
SELECT line_id, auction_text AS auction_time_text, auction_time FROM messages WHERE kind = 'I'
