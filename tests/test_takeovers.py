from comparing import assert_same

from eventide.streaming import takeovers


def test_new_address_logins(spark, data_root, odd_dir):
    for folder in (f"{data_root}/sf0.001", odd_dir):
        assert_same(takeovers.new_address_logins_stream(spark, folder), takeovers.NEW_ADDRESS_LOGINS_SQL, folder)
