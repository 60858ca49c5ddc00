-- Every message of the feed, decoded.
WITH sent AS {{messages}} SELECT * FROM {{decoded(sent)}}
