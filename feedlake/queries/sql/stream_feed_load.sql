-- uses feed_load
