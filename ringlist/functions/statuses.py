"""Call outcome words as the callers enter them. Matching is exact: no trimming or case folding."""

# Answer statuses meaning the contact could not be reached: no answer, cannot contact,
# cut the call, answered but could not talk.
UNREACHABLE_STATUSES = ("ไม่รับสาย", "ติดต่อไม่ได้", "กดตัดสาย", "รับสายไม่สะดวกคุย")
# Answer status meaning the contact answered.
ANSWERED = "รับสาย"
# Results: invalid number, not interested, not the account owner, interested, call back.
INVALID_NUMBER = "เบอร์เสีย"
NOT_INTERESTED = "ไม่สนใจ"
NOT_OWNER = "ไม่ใช่เจ้าของไอดี"
INTERESTED = "สนใจ"
CALL_BACK = "โทรกลับ"

KNOWN_ANSWER_STATUSES = UNREACHABLE_STATUSES + (ANSWERED,)
KNOWN_RESULTS = (INVALID_NUMBER, NOT_INTERESTED, NOT_OWNER, INTERESTED, CALL_BACK)
# Results that ban a contact for good, in any month.
LIFETIME_BAN_RESULTS = (INVALID_NUMBER, NOT_OWNER)
