-- uses dead_letter_messages
